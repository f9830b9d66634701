"""Reports over the delivered snapshots of a register: what changed, appeared, vanished or returned.

A snapshot is the last-named file of each date (a redelivery supersedes its original), and the
snapshots are ordered by date. Most reports look at a company in consecutive snapshots. Copies of a
row collapse first, and then every per-company window and aggregate shares one partitioning. The list of snapshot dates has
one row per delivery, and Spark broadcasts it where its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.bitsets import Bitset, last_number
from tidemark.operators.delta import DATE, FILE, data_columns, delivery_files
from tidemark.operators.packed_rows import ROW, grouped, packed, unpacked, values_of
from tidemark.operators.row_index import row_digest

KEY = "CompanyNumber"
STATUS = "CompanyStatus"
POSTCODE = "RegAddress_PostCode"


def snapshot_dates(files: DataFrame) -> DataFrame:
    """Snapshot dates with their position (1-based) and the previous and next snapshot dates,
    from the delivery manifest (one row per delivery)."""
    order = Window.orderBy(DATE)
    dates = files.where("kept").select(
        DATE,
        F.row_number().over(order).alias("position"),
        F.lag(DATE).over(order).alias("prev_snapshot"),
        F.lead(DATE).over(order).alias("next_snapshot"),
    )
    return dates


def snapshot_rows(rows: DataFrame, files: DataFrame, file_col: str = FILE) -> DataFrame:
    """Rows of the kept files with their snapshot date instead of the file name, repeats kept."""
    return rows.join(files.where("kept").select(file_col, DATE), file_col).drop(file_col)


def packed_runs(rows: DataFrame, files: DataFrame, file_col: str = FILE) -> DataFrame:
    """Each company row, packed, with every unbroken run of snapshots that hold it: positions ``_first`` and ``_last``."""
    versions, found = held_versions(rows, files, file_col)
    held = F.col("_positions")
    begins = F.filter(held, lambda p: ~F.array_contains(held, p - 1))
    ends = F.filter(held, lambda p: ~F.array_contains(held, p + 1))
    runs = versions.withColumn("_positions", found.numbers())
    return runs.select(KEY, ROW, F.inline(F.arrays_zip(begins.alias("_first"), ends.alias("_last"))))


def version_runs(rows: DataFrame, files: DataFrame, file_col: str = FILE) -> DataFrame:
    """What :func:`packed_runs` gives, with the rows' columns."""
    runs = packed_runs(rows, files, file_col).drop(KEY)
    return unpacked(runs, [rows.schema[c] for c in data_columns(rows, file_col)])


def _column_changes(rows: DataFrame, file_col: str) -> DataFrame:
    """Every value that differs (NULL-safe, exact) between consecutive snapshots of a company: the old one and the new one.

    A company changed where a run of one version follows that of another without a gap. The rows are dealt out by
    company once, and stay packed until the values of two versions are compared.
    """
    files = delivery_files(rows, file_col)
    w = Window.partitionBy(KEY).orderBy("_first")
    paired = packed_runs(rows, files, file_col).select("*", F.lag("_last").over(w).alias("_prev_last"), F.lag(ROW).over(w).alias("_prev"))
    dates = snapshot_dates(files).select(F.col("position").alias("_first"), DATE, "prev_snapshot")
    paired = paired.where(F.col("_prev_last") == F.col("_first") - 1).join(dates, "_first")
    names = F.array(*map(F.lit, data_columns(rows, file_col)))
    cells = F.arrays_zip(names.alias("column_name"), values_of("_prev").alias("old_value"), values_of(ROW).alias("new_value"))
    changed = F.filter(cells, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return paired.select(KEY, F.col("prev_snapshot").alias("from_date"), F.col(DATE).alias("to_date"), F.inline(changed))


def company_change_log(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Every value that differs (NULL-safe, exact) for a company present in consecutive snapshots."""
    return _column_changes(rows, file_col)


def _loose(text):
    """Value with surrounding Unicode white space removed, upper-cased."""
    return F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def cosmetic_changes(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Changes that only alter letter case or surrounding white space; NULLs never match."""
    changes = _column_changes(rows, file_col)
    return changes.where(
        (F.col("old_value") != F.col("new_value"))
        & (_loose(F.col("old_value")) == _loose(F.col("new_value")))
    )


def _presence(rows: DataFrame, files: DataFrame, file_col: str, extra: list[str]) -> DataFrame:
    return snapshot_rows(rows, files, file_col).select(KEY, DATE, *extra).distinct().repartition(KEY)


def removed_companies(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Companies present in a snapshot and absent from the next, with their status and return."""
    files = delivery_files(rows, file_col)
    dates = snapshot_dates(files)
    p = _presence(rows, files, file_col, [STATUS])
    w = Window.partitionBy(KEY).orderBy(DATE)
    p = p.withColumn("_next_present", F.lead(DATE).over(w)).join(dates.select(DATE, "next_snapshot"), DATE)
    gone = p.where(
        F.col("next_snapshot").isNotNull() & ~F.col("_next_present").eqNullSafe(F.col("next_snapshot"))
    )
    return gone.select(
        KEY,
        F.col(DATE).alias("last_date"),
        F.col("next_snapshot").alias("next_date"),
        F.col(STATUS).alias("last_status"),
        F.col("_next_present").isNotNull().alias("returns"),
    )


def new_companies_per_snapshot(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Per snapshot: companies held, companies no earlier snapshot held, companies that left."""
    files = delivery_files(rows, file_col)
    dates = snapshot_dates(files)
    p = _presence(rows, files, file_col, [])
    w = Window.partitionBy(KEY).orderBy(DATE)
    p = p.select(KEY, DATE, F.lag(DATE).over(w).alias("_prev_present"), F.lead(DATE).over(w).alias("_next_present"))
    p = p.join(dates.select(DATE, "next_snapshot"), DATE)
    held = p.groupBy(DATE).agg(
        F.count("*").alias("companies"),
        F.count_if(F.col("_prev_present").isNull()).alias("new_companies"),
    )
    left = (
        p.where(F.col("next_snapshot").isNotNull() & ~F.col("_next_present").eqNullSafe(F.col("next_snapshot")))
        .groupBy(F.col("next_snapshot").alias(DATE))
        .agg(F.count("*").alias("gone_companies"))
    )
    out = dates.select(DATE).join(held, DATE, "left").join(left, DATE, "left")
    return out.select(
        DATE,
        F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies"),
        F.coalesce("new_companies", F.lit(0)).cast("bigint").alias("new_companies"),
        F.coalesce("gone_companies", F.lit(0)).cast("bigint").alias("gone_companies"),
    )


def status_transitions(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Counts of companies whose status differs (NULL-safe) between consecutive snapshots."""
    files = delivery_files(rows, file_col)
    dates = snapshot_dates(files)
    p = _presence(rows, files, file_col, [STATUS])
    w = Window.partitionBy(KEY).orderBy(DATE)
    p = p.select(
        KEY, DATE, STATUS, F.lag(DATE).over(w).alias("_prev_present"), F.lag(STATUS).over(w).alias("_prev_status")
    ).join(dates.select(DATE, "prev_snapshot"), DATE)
    moved = p.where(
        (F.col("_prev_present") == F.col("prev_snapshot")) & ~F.col(STATUS).eqNullSafe(F.col("_prev_status"))
    )
    return moved.groupBy(
        F.col("prev_snapshot").alias("from_date"),
        F.col(DATE).alias("to_date"),
        F.col("_prev_status").alias("from_status"),
        F.col(STATUS).alias("to_status"),
    ).agg(F.count("*").alias("companies"))


def reverted_rows(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Company versions that differ from the company's previous snapshot but were delivered before.

    A version is known by the digest of all its columns. Copies collapse before rows are dealt out by company.
    """
    version = row_digest(data_columns(rows, file_col)).alias("_version")
    v = snapshot_rows(rows, delivery_files(rows, file_col), file_col).select(KEY, DATE, version).distinct().repartition(KEY)
    by_company = Window.partitionBy(KEY).orderBy(DATE)
    by_version = Window.partitionBy(KEY, "_version")
    v = v.select(
        KEY,
        DATE,
        "_version",
        F.lag("_version").over(by_company).alias("_prev"),
        F.min(DATE).over(by_version).alias("first_seen_date"),
    )
    back = v.where(
        F.col("_prev").isNotNull()
        & ~F.col("_version").eqNullSafe(F.col("_prev"))
        & (F.col("first_seen_date") < F.col(DATE))
    )
    return back.select(KEY, DATE, "first_seen_date").distinct()


def held_versions(rows: DataFrame, files: DataFrame, file_col: str = FILE) -> tuple[DataFrame, Bitset]:
    """Each company's distinct rows, packed, with the set of snapshots that hold them, by position; dealt out by company."""
    held = Bitset(last_number(files, "date_rank"))
    placed = rows.join(files.where("kept").select(file_col, "date_rank"), file_col)
    placed = placed.select(KEY, packed(data_columns(rows, file_col)), "date_rank")
    return grouped(placed, [KEY], *held.gathered("date_rank")), held


def company_validity(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Every version of every company with the dates between which it was valid.

    One row per unbroken run of snapshots that hold a version. ``valid_from`` is the date of the run's
    first snapshot, ``valid_to`` that of the first one after it, NULL if the run reaches the newest.
    """
    files = delivery_files(rows, file_col)
    dates = snapshot_dates(files)
    first = dates.select(F.col("position").alias("_first"), F.col(DATE).alias("valid_from"))
    last = dates.select(F.col("position").alias("_last"), F.col("next_snapshot").alias("valid_to"))
    runs = version_runs(rows, files, file_col).join(first, "_first").join(last, "_last")
    return runs.select(*data_columns(rows, file_col), "valid_from", "valid_to")


def company_timeline(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Per company: first and last snapshot, snapshots held, gaps between, distinct versions.

    Rows are gathered per version first, with the snapshots that hold it, and then per company. They are
    dealt out once for both.
    """
    files = delivery_files(rows, file_col)
    dates = snapshot_dates(files)
    versions, held = held_versions(rows, files, file_col)
    per = versions.groupBy(KEY).agg(F.count("*").alias("versions"), *held.united()).withColumn("_at", held.numbers())
    per = per.select(KEY, "versions", F.col("_at")[0].alias("_p0"), F.element_at("_at", -1).alias("_p1"), held.size().alias("snapshots"))
    first = dates.select(F.col("position").alias("_p0"), F.col(DATE).alias("first_date"))
    last = dates.select(F.col("position").alias("_p1"), F.col(DATE).alias("last_date"))
    per = per.join(first, "_p0").join(last, "_p1")
    return per.select(
        KEY,
        "first_date",
        "last_date",
        F.col("snapshots").cast("bigint").alias("snapshots"),
        (F.col("_p1") - F.col("_p0") + 1 - F.col("snapshots")).cast("bigint").alias("gaps"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def latest_snapshot(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Rows of the greatest file name, found with a scalar subquery rather than a join."""
    newest = rows.select(F.max(file_col)).scalar()
    return rows.where(F.col(file_col) == newest)


def company_current_state(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Each company's distinct row in the newest snapshot; older files are never consulted."""
    cols = data_columns(rows, file_col)
    return latest_snapshot(rows, file_col).select(*cols).distinct()


def postcode_key(col) -> F.Column:
    """Postcode upper-cased with all white space removed; NULL when that leaves nothing."""
    return F.nullif(F.upper(F.regexp_replace(col, r"(?U)\s", "")), F.lit(""))


def address_concentration(rows: DataFrame, top: int = 20, file_col: str = FILE) -> DataFrame:
    """The ``top`` postcodes by distinct companies in the newest snapshot, with share and rank."""
    snap = latest_snapshot(rows, file_col)
    total = snap.select(F.count_distinct(KEY)).scalar()
    per = (
        snap.select(postcode_key(F.col(POSTCODE)).alias("postcode"), KEY)
        .where(F.col("postcode").isNotNull())
        .groupBy("postcode")
        .agg(F.count_distinct(KEY).alias("companies"))
    )
    ranked = per.orderBy(F.desc("companies"), F.asc("postcode")).limit(top)
    w = Window.orderBy(F.desc("companies"), F.asc("postcode"))
    return ranked.select(
        "postcode",
        F.col("companies").cast("bigint").alias("companies"),
        (F.col("companies") / total).cast("double").alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def snapshot_duplicates(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Per delivered file: rows, distinct rows (NULL equal to NULL), repeats and companies.

    Rows are compared by digests of all their columns, so no wide row is shuffled.
    """
    groups = rows.groupBy(file_col, KEY, row_digest(data_columns(rows, file_col)).alias("_row")).agg(F.count("*").alias("n"))
    per = groups.groupBy(file_col).agg(
        F.sum("n").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(KEY).alias("companies"),
    )
    return per.select(
        file_col,
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("companies").cast("bigint").alias("companies"),
    )


def distinct_companies_approx(rows: DataFrame, rsd: float = 0.005, file_col: str = FILE) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per file; ``rsd`` is the relative std. error."""
    return rows.groupBy(file_col).agg(
        F.approx_count_distinct(KEY, rsd).cast("double").alias("companies_approx")
    )


def redelivery_diff(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Distinct rows held by only one of a date's original file and its redelivery."""
    cols = data_columns(rows, file_col)
    files = delivery_files(rows, file_col)
    by_date = Window.partitionBy(DATE)
    files = files.select(
        file_col,
        DATE,
        (F.col(file_col) == F.min(file_col).over(by_date)).alias("_original"),
        F.count("*").over(by_date).alias("_files"),
    ).where(F.col("_files") > 1)
    tagged = rows.join(files.drop("_files"), file_col)
    sides = tagged.groupBy(DATE, *cols).agg(
        F.max(F.col("_original").cast("int")).alias("_o"),
        F.max((~F.col("_original")).cast("int")).alias("_r"),
    )
    one_side = sides.where(F.col("_o") + F.col("_r") == 1)
    side = F.when(F.col("_o") == 1, F.lit("only_original")).otherwise(F.lit("only_redelivery"))
    return one_side.select(DATE, side.alias("side"), *cols)


def heavy_hitters(values: DataFrame, column: str, min_share: float) -> DataFrame:
    """Keys that hold at least ``min_share`` of all rows, with their share; rows without a key count in the total.

    Partial counts reach the shuffle, one per key and task, so a common key costs no more than others.
    """
    total = values.select(F.count("*")).scalar()
    counts = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    return counts.select(column, (F.col("n") / total).alias("share_approx")).where(F.col("share_approx") >= min_share)


def postcode_heavy_hitters_approx(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Postcodes holding at least ``min_share`` of all register rows, with their share."""
    keyed = rows.select(postcode_key(F.col(POSTCODE)).alias("postcode"))
    return heavy_hitters(keyed, "postcode", min_share)



def company_name_history(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Every name that each company has borne, with the dates, and how many companies have borne it.

    Former names come from all snapshots, with the date of the change as ``borne_until``; a date that isn't in the
    calendar counts as missing. The current name is that of the newest snapshot that holds the company.
    ``bearers`` counts names that differ only in case or in blanks around them as one.
    """
    files = delivery_files(rows, file_col)
    placed = rows.join(files.where("kept").select(file_col, "date_rank"), file_col)
    pairs = F.array(*(F.struct(F.col(f"PreviousName_{n}_CompanyName").alias("name"), F.col(f"PreviousName_{n}_CONDATE").alias("date")) for n in range(1, 11)))
    until = F.when(F.col("date").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date("date", "dd/MM/yyyy")).alias("borne_until")
    former = placed.select(KEY, F.inline(pairs)).where("name != ''").select(KEY, "name", F.lit(False).alias("is_current"), until).distinct()
    newest = placed.groupBy(KEY).agg(F.max(F.struct("date_rank", "CompanyName"))["CompanyName"].alias("name"))
    current = newest.select(KEY, "name", F.lit(True).alias("is_current"), F.lit(None).cast("date").alias("borne_until"))
    changes = F.collect_set("borne_until").over(Window.partitionBy(KEY))  # as many as the company had names
    names = former.unionByName(current).withColumn("_changes", changes).withColumn("_name", F.upper(F.trim("name")))
    before = F.filter("_changes", lambda d: F.col("is_current") | (d < F.col("borne_until")))
    bearers = names.select("_name", KEY).distinct().groupBy("_name").agg(F.count("*").alias("bearers"))
    return names.join(bearers, "_name").select(KEY, "name", "is_current", F.array_max(before).alias("borne_from"), "borne_until", "bearers")
