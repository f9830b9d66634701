"""Column expressions over object paths, archive names, dates and sizes.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
Patterns that depend on a feed's file prefix take the prefix as a column, so one expression serves
every feed of a joined listing; the prefix is always quoted (``\\Q...\\E``) and never read as a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes in one GiB.
GIB = 1024**3

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(prefix: Column | str) -> Column:
    """A regex fragment matching ``prefix`` literally."""
    p = _col(prefix)
    return F.concat(F.lit("\\Q"), F.replace(p, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def regex_extract(text: Column, pattern: Column, group: int) -> Column:
    """``regexp_extract`` with a pattern computed per row; NULL instead of '' when nothing matches."""
    return F.nullif(F.call_function("regexp_extract", text, pattern, F.lit(group)), F.lit(""))


def last_segment(path: Column | str) -> Column:
    """Text after the last '/', or the whole path when there is none ('' for a folder marker)."""
    return F.substring_index(_col(path), "/", -1)


def loose_name_pattern(prefix: Column | str, extension: str = "zip") -> Column:
    """The permissive delivery pattern: ``<prefix>-`` followed anywhere later by ``.<extension>``.

    The capture runs from the last ``<prefix>-`` that has ``.<extension>`` after it through the last
    ``.<extension>``; nothing needs to follow, so ``.zip.bak`` still matches, and case counts.
    """
    return F.concat(F.lit("^.*("), _quoted(prefix), F.lit(f"-.*\\.{extension})"))


def snapshot_file_name(path: Column | str, prefix: Column | str, extension: str = "zip") -> Column:
    """Archive name cut out of an object path by the permissive pattern; NULL if it does not match."""
    return regex_extract(_col(path), loose_name_pattern(prefix, extension), 1)


def loosely_kept(path: Column | str, prefix: Column | str, extension: str = "zip") -> Column:
    """True when the permissive pattern finds an archive name in the path."""
    return snapshot_file_name(path, prefix, extension).isNotNull()


def snapshot_date_text(name: Column | str, extension: str = "zip") -> Column:
    """The last ``-YYYY-MM-DD`` that has ``.<extension>`` somewhere after it, without the hyphen."""
    return F.nullif(F.regexp_extract(_col(name), f"^.*-({_DATE}).*\\.{extension}", 1), F.lit(""))


def is_calendar_date(text: Column | str) -> Column:
    """True for a real 'YYYY-MM-DD' date, false for text such as month 13, NULL for NULL."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None)).otherwise(
        t.rlike(f"^{_DATE}$") & F.try_to_date(t, "yyyy-MM-dd").isNotNull()
    )


def strict_archive_date(name: Column | str, prefix: Column | str, extension: str = "zip") -> Column:
    """The date of a name that is exactly ``<prefix>-YYYY-MM-DD.<extension>`` with a calendar date.

    NULL for any other name. Prefix and extension compare case-sensitively and literally.
    """
    n = _col(name)
    pattern = F.concat(F.lit("^"), _quoted(prefix), F.lit(f"-({_DATE})\\.{extension}$"))
    d = regex_extract(n, pattern, 1)
    return F.when(is_calendar_date(d), d)


def bytes_to_gib(size_bytes: Column | str) -> Column:
    """Bytes to GiB, rounded to four places with exact halves going to the even digit."""
    return F.bround(_col(size_bytes).cast("double") / F.lit(GIB), 4).cast("double")


def partition_value(path: Column | str, column: str = "date_sent") -> Column:
    """Text between ``<column>=`` and the next '/' of a path; NULL if the path has no such folder."""
    return F.nullif(F.regexp_extract(_col(path), f"/{column}=([^/]*)/", 1), F.lit(""))


def ancestors(path: Column | str) -> Column:
    """Every proper folder prefix of a '/'-separated path: 'a/b/c.zip' gives ['a', 'a/b'].

    Exploding this turns "path starts with <prefix> + '/'" into an equality on the prefix, so a
    listing can be matched to its feeds with an equi-join instead of a nested-loop join.
    """
    parts = F.split(_col(path), "/")
    return F.when(
        F.size(parts) > 1,
        F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1),
            lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"),
        ),
    ).otherwise(F.array().cast("array<string>"))
