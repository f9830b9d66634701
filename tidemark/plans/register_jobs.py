"""Jobs over the delivered register snapshots (table ``register_rows``).

Each job takes ``(spark, tables_dir)``, reads the tables it needs from ``tables_dir`` and returns a
DataFrame. Next to each job whose result plain SQL can state sits that SQL (DuckDB dialect, tables
registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import delta, presence, profile, register
from tidemark.workspace import read_table, scratch_path

REGISTER = "register_rows"

# Delivered files with their date and whether each is the last-named file of its date.
_KEPT_SQL = r"""
files AS (
  SELECT source_file, regexp_extract(source_file, '^.*-([0-9]{4}-[0-9]{2}-[0-9]{2}).*\.zip', 1) AS date_sent
  FROM (SELECT DISTINCT source_file FROM register_rows)
),
kept AS (SELECT date_sent, max(source_file) AS source_file FROM files GROUP BY date_sent),
dates AS (
  SELECT date_sent, row_number() OVER (ORDER BY date_sent) AS position,
         lag(date_sent) OVER (ORDER BY date_sent) AS prev_snapshot,
         lead(date_sent) OVER (ORDER BY date_sent) AS next_snapshot
  FROM kept
),
snap AS (SELECT k.date_sent, r.* EXCLUDE (source_file) FROM register_rows r JOIN kept k USING (source_file))
"""


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTER)


def snapshot_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, its distinct rows that no earlier-named file holds."""
    return delta.snapshot_delta(_rows(spark, tables_dir))


SNAPSHOT_DELTA_SQL = """
SELECT source_file, * EXCLUDE (source_file) FROM (
  SELECT * EXCLUDE (source_file), min(source_file) AS source_file FROM register_rows GROUP BY ALL
)
"""


def stamp_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with the date in its file name as the text column ``date_sent``."""
    return delta.stamp_by_file_name(_rows(spark, tables_dir))


STAMP_PARTITION_SQL = r"""
SELECT * EXCLUDE (source_file),
       regexp_extract(source_file, '^.*-([0-9]{4}-[0-9]{2}-[0-9]{2}).*\.zip', 1) AS date_sent
FROM register_rows
"""


def union_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered snapshots stacked by column position, every row kept.

    Each delivered file is one frame, read with a filter on its name that reaches the scan. A table
    without deliveries is an error.
    """
    rows = _rows(spark, tables_dir)
    files = [r[0] for r in rows.select(delta.FILE).distinct().orderBy(delta.FILE).collect()]  # one name per delivery
    return delta.union_snapshots([rows.where(F.col(delta.FILE) == f).select(*delta.data_columns(rows)) for f in files])


UNION_SNAPSHOTS_SQL = "SELECT * EXCLUDE (source_file) FROM register_rows"


def delta_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load of a backfill in file-name order: history rows, snapshot rows and new rows."""
    return delta.delta_stats(_rows(spark, tables_dir))


DELTA_STATS_SQL = (
    "WITH"
    + _KEPT_SQL
    + r""",
first_date AS (SELECT min(date_sent) AS d FROM kept),
tagged AS (
  SELECT f.source_file, f.date_sent, (k.source_file IS NOT NULL) AS kept,
         (f.date_sent = (SELECT d FROM first_date)) AS first, ver
  FROM register_rows r JOIN files f USING (source_file) LEFT JOIN kept k USING (source_file),
       LATERAL (SELECT r.* EXCLUDE (source_file)) ver
),
pairs AS (
  SELECT *, min(CASE WHEN kept THEN date_sent END) OVER (PARTITION BY ver) AS ekd
  FROM (SELECT source_file, date_sent, kept, first, ver, count(*) AS n FROM tagged GROUP BY ALL)
),
per_file AS (
  SELECT source_file, date_sent, sum(n) AS snapshot_rows,
         sum(CASE WHEN first THEN n WHEN ekd IS NULL OR ekd >= date_sent THEN 1 ELSE 0 END) AS new_rows,
         sum(CASE WHEN kept AND first THEN n WHEN kept AND ekd = date_sent THEN 1 ELSE 0 END) AS stored
  FROM pairs GROUP BY source_file, date_sent
),
per_date AS (SELECT date_sent, sum(stored) AS stored FROM per_file GROUP BY date_sent)
SELECT p.source_file, p.date_sent,
       CAST(coalesce((SELECT sum(stored) FROM per_date d WHERE d.date_sent < p.date_sent), 0) AS BIGINT) AS history_rows,
       CAST(p.snapshot_rows AS BIGINT) AS snapshot_rows, CAST(p.new_rows AS BIGINT) AS new_rows,
       p.new_rows = 0 AS empty_delta,
       p.snapshot_rows < coalesce((SELECT sum(stored) FROM per_date d WHERE d.date_sent < p.date_sent), 0)
         AS smaller_than_history
FROM per_file p
"""
)


def company_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's row as delivered in the newest snapshot."""
    return register.company_current_state(_rows(spark, tables_dir))


COMPANY_CURRENT_STATE_SQL = """
SELECT DISTINCT * EXCLUDE (source_file) FROM register_rows
WHERE source_file = (SELECT max(source_file) FROM register_rows)
"""


def company_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changed value of a company between consecutive snapshots."""
    return register.company_change_log(_rows(spark, tables_dir))


_CELLS_SQL = (
    "WITH"
    + _KEPT_SQL
    + """,
v AS (
  SELECT date_sent, CompanyNumber AS _company, coalesce(COLUMNS(* EXCLUDE (date_sent)), chr(0)) FROM (SELECT DISTINCT * FROM snap)
),
cells AS (
  SELECT date_sent, _company, column_name, nullif(val, chr(0)) AS val FROM (
    UNPIVOT v ON COLUMNS(* EXCLUDE (date_sent, _company)) INTO NAME column_name VALUE val
  )
),
pairs AS (
  SELECT c._company AS CompanyNumber, p.date_sent AS from_date, c.date_sent AS to_date,
         c.column_name, p.val AS old_value, c.val AS new_value
  FROM cells c JOIN dates d ON c.date_sent = d.date_sent
  JOIN cells p ON p._company = c._company AND p.date_sent = d.prev_snapshot AND p.column_name = c.column_name
)
"""
)

COMPANY_CHANGE_LOG_SQL = _CELLS_SQL + "SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value"

COSMETIC_CHANGES_SQL = (
    _CELLS_SQL
    + r"""SELECT * FROM pairs WHERE old_value <> new_value
AND upper(regexp_replace(old_value, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(new_value, '^\s+|\s+$', '', 'g'))"""
)


def cosmetic_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes between consecutive snapshots that only alter case or surrounding white space."""
    return register.cosmetic_changes(_rows(spark, tables_dir))


def removed_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that drop out between one snapshot and the next."""
    return register.removed_companies(_rows(spark, tables_dir))


REMOVED_COMPANIES_SQL = (
    "WITH"
    + _KEPT_SQL
    + """,
p AS (SELECT DISTINCT CompanyNumber, date_sent, CompanyStatus FROM snap),
q AS (SELECT *, lead(date_sent) OVER (PARTITION BY CompanyNumber ORDER BY date_sent) AS next_present FROM p)
SELECT q.CompanyNumber, q.date_sent AS last_date, d.next_snapshot AS next_date, q.CompanyStatus AS last_status,
       q.next_present IS NOT NULL AS returns
FROM q JOIN dates d USING (date_sent)
WHERE d.next_snapshot IS NOT NULL AND q.next_present IS DISTINCT FROM d.next_snapshot
"""
)


def new_companies_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: companies held, introduced and gone."""
    return register.new_companies_per_snapshot(_rows(spark, tables_dir))


NEW_COMPANIES_PER_SNAPSHOT_SQL = (
    "WITH"
    + _KEPT_SQL
    + """,
p AS (SELECT DISTINCT CompanyNumber, date_sent FROM snap),
firsts AS (SELECT CompanyNumber, min(date_sent) AS first_date FROM p GROUP BY 1)
SELECT d.date_sent,
  CAST((SELECT count(*) FROM p WHERE p.date_sent = d.date_sent) AS BIGINT) AS companies,
  CAST((SELECT count(*) FROM firsts f WHERE f.first_date = d.date_sent) AS BIGINT) AS new_companies,
  CAST((SELECT count(*) FROM p WHERE p.date_sent = d.prev_snapshot AND NOT EXISTS (
      SELECT 1 FROM p p2 WHERE p2.CompanyNumber = p.CompanyNumber AND p2.date_sent = d.date_sent)) AS BIGINT)
    AS gone_companies
FROM dates d
"""
)


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status moves between consecutive snapshots."""
    return register.status_transitions(_rows(spark, tables_dir))


STATUS_TRANSITIONS_SQL = (
    "WITH"
    + _KEPT_SQL
    + """,
p AS (SELECT DISTINCT CompanyNumber, date_sent, CompanyStatus FROM snap)
SELECT d.prev_snapshot AS from_date, c.date_sent AS to_date, o.CompanyStatus AS from_status,
       c.CompanyStatus AS to_status, CAST(count(*) AS BIGINT) AS companies
FROM p c JOIN dates d USING (date_sent)
JOIN p o ON o.CompanyNumber = c.CompanyNumber AND o.date_sent = d.prev_snapshot
WHERE o.CompanyStatus IS DISTINCT FROM c.CompanyStatus
GROUP BY ALL
"""
)


def reverted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company rows that return to an earlier delivered version."""
    return register.reverted_rows(_rows(spark, tables_dir))


REVERTED_ROWS_SQL = (
    "WITH"
    + _KEPT_SQL
    + """,
v AS (SELECT DISTINCT * FROM snap),
s AS (SELECT v.date_sent, v.CompanyNumber, ver FROM v, LATERAL (SELECT v.* EXCLUDE (date_sent)) ver),
w AS (
  SELECT CompanyNumber, date_sent, ver,
         lag(ver) OVER (PARTITION BY CompanyNumber ORDER BY date_sent) AS prev_ver,
         min(date_sent) OVER (PARTITION BY ver) AS first_seen_date
  FROM s
)
SELECT DISTINCT CompanyNumber, date_sent, first_seen_date FROM w
WHERE prev_ver IS NOT NULL AND prev_ver IS DISTINCT FROM ver AND first_seen_date < date_sent
"""
)


def company_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: presence across all snapshots and its number of distinct versions."""
    return register.company_timeline(_rows(spark, tables_dir))


COMPANY_TIMELINE_SQL = (
    "WITH"
    + _KEPT_SQL
    + """,
v AS (SELECT DISTINCT * FROM snap),
per AS (
  SELECT CompanyNumber, min(date_sent) AS first_date, max(date_sent) AS last_date,
         count(DISTINCT date_sent) AS snapshots
  FROM v GROUP BY 1
),
vers AS (SELECT CompanyNumber, count(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (date_sent) FROM v) GROUP BY 1)
SELECT per.CompanyNumber, first_date, last_date, CAST(snapshots AS BIGINT) AS snapshots,
       CAST(d1.position - d0.position + 1 - snapshots AS BIGINT) AS gaps, CAST(versions AS BIGINT) AS versions
FROM per JOIN vers USING (CompanyNumber)
JOIN dates d0 ON d0.date_sent = first_date JOIN dates d1 ON d1.date_sent = last_date
"""
)


def companies_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimated number of different companies on the register in each period between two snapshots."""
    rows = _rows(spark, tables_dir)
    summaries = scratch_path(spark, "summaries")
    presence.add_summaries(register.snapshot_rows(rows, delta.delivery_files(rows)), summaries)
    return presence.companies_in_period(spark, summaries)


def snapshot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of each delivered snapshot, profiled against the delivery before it."""
    return profile.snapshot_profile(_rows(spark, tables_dir))


SNAPSHOT_PROFILE_SQL = """
WITH ranked AS (SELECT source_file, dense_rank() OVER (ORDER BY source_file) AS n, * EXCLUDE (source_file) FROM register_rows),
cells AS (SELECT * FROM ranked UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (source_file, n)))),
held AS (SELECT DISTINCT n, column_name, value FROM cells WHERE value <> ''),
unseen AS (
  SELECT h.n, h.column_name, count(*) AS unseen
  FROM held h ANTI JOIN held p ON p.n = h.n - 1 AND p.column_name = h.column_name AND p.value = h.value GROUP BY ALL
),
stats AS (
  SELECT source_file, n, column_name, count(*) AS row_count, count(*) FILTER (WHERE value IS NULL) AS nulls,
         count(*) FILTER (WHERE value = '') AS empties, count(DISTINCT value) FILTER (WHERE value <> '') AS distinct_values,
         CAST(min(length(value)) FILTER (WHERE value <> '') AS INT) AS min_length,
         CAST(max(length(value)) FILTER (WHERE value <> '') AS INT) AS max_length
  FROM cells GROUP BY ALL
)
SELECT s.source_file, s.column_name, row_count, nulls, empties, distinct_values, min_length, max_length,
       CASE WHEN s.n > 1 THEN coalesce(unseen, 0) END AS unseen_values
FROM stats s LEFT JOIN unseen u ON u.n = s.n AND u.column_name = s.column_name
"""


def company_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name each company has borne, when, and how many companies have borne it."""
    return register.company_name_history(_rows(spark, tables_dir))


COMPANY_NAME_HISTORY_SQL = (
    "WITH"
    + _KEPT_SQL
    + ", previous AS ("
    + " UNION ".join(f"SELECT CompanyNumber, PreviousName_{n}_CompanyName AS name, PreviousName_{n}_CONDATE AS changed FROM snap" for n in range(1, 11))
    + r"""),
former AS (
  SELECT DISTINCT CompanyNumber, name, false AS is_current,
         CASE WHEN regexp_full_match(changed, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(changed, '%d/%m/%Y') AS DATE) END AS borne_until
  FROM previous WHERE name <> ''
),
names AS (
  SELECT * FROM former
  UNION ALL SELECT CompanyNumber, arg_max(CompanyName, date_sent), true, NULL FROM snap GROUP BY CompanyNumber
),
bearers AS (SELECT upper(trim(name)) AS name, count(DISTINCT CompanyNumber) AS bearers FROM names GROUP BY ALL)
SELECT n.CompanyNumber, n.name, n.is_current,
       (SELECT max(f.borne_until) FROM former f WHERE f.CompanyNumber = n.CompanyNumber AND (n.is_current OR f.borne_until < n.borne_until)) AS borne_from,
       n.borne_until, b.bearers
FROM names n JOIN bearers b ON b.name = upper(trim(n.name))
"""
)


def snapshot_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, distinct rows, repeats and companies."""
    return register.snapshot_duplicates(_rows(spark, tables_dir))


SNAPSHOT_DUPLICATES_SQL = """
SELECT source_file, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(count(DISTINCT CompanyNumber) AS BIGINT) AS companies
FROM (SELECT *, count(*) AS n FROM register_rows GROUP BY ALL)
GROUP BY source_file
"""


def address_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 postcodes with most companies in the newest snapshot."""
    return register.address_concentration(_rows(spark, tables_dir))


ADDRESS_CONCENTRATION_SQL = r"""
WITH snap AS (SELECT * FROM register_rows WHERE source_file = (SELECT max(source_file) FROM register_rows)),
per AS (
  SELECT nullif(upper(regexp_replace(RegAddress_PostCode, '\s', '', 'g')), '') AS postcode,
         count(DISTINCT CompanyNumber) AS companies
  FROM snap GROUP BY 1 HAVING postcode IS NOT NULL
)
SELECT postcode, CAST(companies AS BIGINT) AS companies,
       companies / (SELECT count(DISTINCT CompanyNumber) FROM snap) AS share,
       CAST(row_number() OVER (ORDER BY companies DESC, postcode) AS INTEGER) AS rank
FROM per ORDER BY companies DESC, postcode LIMIT 20
"""


def redelivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows found in only one of a snapshot and its same-date redelivery."""
    return register.redelivery_diff(_rows(spark, tables_dir))


REDELIVERY_DIFF_SQL = (
    "WITH"
    + _KEPT_SQL
    + """,
pairs AS (
  SELECT date_sent, min(source_file) AS original FROM files GROUP BY 1 HAVING count(*) > 1
),
tagged AS (
  SELECT p.date_sent, r.source_file = p.original AS is_original, r.* EXCLUDE (source_file)
  FROM register_rows r JOIN files f USING (source_file) JOIN pairs p ON p.date_sent = f.date_sent
),
sides AS (
  SELECT * EXCLUDE (is_original), max(is_original::INT) AS o, max((NOT is_original)::INT) AS r
  FROM tagged GROUP BY ALL
)
SELECT date_sent, CASE WHEN o = 1 THEN 'only_original' ELSE 'only_redelivery' END AS side,
       * EXCLUDE (date_sent, o, r)
FROM sides WHERE o + r = 1
"""
)


def distinct_companies_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct companies per delivered file (HyperLogLog++)."""
    return register.distinct_companies_approx(_rows(spark, tables_dir))


def postcode_heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postcodes holding at least 1% of all register rows, by a one-pass sketch."""
    return register.postcode_heavy_hitters_approx(_rows(spark, tables_dir))


def company_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every company with the dates between which it was valid."""
    return register.company_validity(_rows(spark, tables_dir))


COMPANY_VALIDITY_SQL = (
    "WITH"
    + _KEPT_SQL
    + """,
v AS (
  SELECT DISTINCT k.date_sent, ver
  FROM register_rows r JOIN kept k USING (source_file), LATERAL (SELECT r.* EXCLUDE (source_file)) ver
),
runs AS (
  SELECT ver, position, position - row_number() OVER (PARTITION BY ver ORDER BY position) AS run
  FROM v JOIN dates USING (date_sent)
),
spans AS (SELECT ver, min(position) AS first, max(position) AS last FROM runs GROUP BY ver, run)
SELECT unnest(ver), f.date_sent AS valid_from, l.next_snapshot AS valid_to
FROM spans JOIN dates f ON f.position = spans.first JOIN dates l ON l.position = spans.last
"""
)
