"""Jobs over the feed configuration, the object listing and the progress ledger.

Each job takes ``(spark, tables_dir)``. Beside each job whose result plain SQL can state sits that
SQL (DuckDB dialect, tables registered as views under their names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ledger, manifest, schema_checks
from tidemark.workspace import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object under each feed's landing prefix, with its name and size."""
    return manifest.file_manifest(_t(spark, tables_dir, "object_listing"), _t(spark, tables_dir, "feed_config"))


FILE_MANIFEST_SQL = """
SELECT f.feed_name, o.object_path, regexp_extract(o.object_path, '[^/]*$') AS file_name, o.size_bytes, o.modified_at
FROM object_listing o JOIN feed_config f ON starts_with(o.object_path, f.source_prefix || '/')
"""


def filter_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered archives kept by the permissive name pattern, cut to their archive names."""
    return manifest.filter_feed_files(_t(spark, tables_dir, "object_listing"), _t(spark, tables_dir, "feed_config"))


# The permissive pattern in SQL: everything from the last '<prefix>-' with a '.zip' after it
# through the last '.zip'. DuckDB's regex engine has no \Q..\E, so the prefix is escaped first.
_LOOSE = (
    "nullif(regexp_extract(o.object_path, '^.*(' || regexp_replace(f.filename, '([^A-Za-z0-9])', '\\\\\\1', 'g')"
    " || '-.*\\.zip)', 1), '')"
)

FILTER_FEED_FILES_SQL = f"""
SELECT * FROM (
  SELECT f.feed_name, o.object_path, {_LOOSE} AS file_name, o.size_bytes
  FROM object_listing o JOIN feed_config f ON starts_with(o.object_path, f.source_prefix || '/')
) WHERE file_name IS NOT NULL
"""


def snapshot_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive name of each landing object, NULL where the permissive pattern does not match."""
    return manifest.snapshot_file_names(_t(spark, tables_dir, "object_listing"), _t(spark, tables_dir, "feed_config"))


SNAPSHOT_FILE_NAME_SQL = f"""
SELECT f.feed_name, o.object_path, {_LOOSE} AS file_name
FROM object_listing o JOIN feed_config f ON starts_with(o.object_path, f.source_prefix || '/')
"""


def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot date of each kept archive name and whether it is a calendar date."""
    return manifest.snapshot_dates(_t(spark, tables_dir, "object_listing"), _t(spark, tables_dir, "feed_config"))


SNAPSHOT_DATE_SQL = (
    "WITH k AS ("
    + FILTER_FEED_FILES_SQL
    + r"""), d AS (
  SELECT *, nullif(regexp_extract(file_name, '^.*-([0-9]{4}-[0-9]{2}-[0-9]{2}).*\.zip', 1), '') AS date_text FROM k
)
SELECT feed_name, object_path, file_name, date_text,
       CASE WHEN date_text IS NULL THEN NULL ELSE try_strptime(date_text, '%Y-%m-%d') IS NOT NULL END AS valid_date
FROM d
"""
)


def bytes_to_gib(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored object's size in GiB, four places, ties to even."""
    return manifest.object_sizes(_t(spark, tables_dir, "object_listing"))


# Rounding half to even, exactly: size / 2^30 * 10^4 as a decimal, then banker's rounding.
_BROUND = (
    "(CASE WHEN ({x} * 10000) % 1073741824 * 2 = 1073741824 AND (({x} * 10000) // 1073741824) % 2 = 0 "
    "THEN (({x} * 10000) // 1073741824) / 10000.0 "
    "ELSE round(({x})::HUGEINT * 10000 / 1073741824.0) / 10000.0 END)::DOUBLE"
)

BYTES_TO_GIB_SQL = "SELECT object_path, size_bytes, " + _BROUND.format(x="size_bytes") + " AS size_gib FROM object_listing"


def dataset_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes under each feed's published prefix, in bytes and GiB."""
    return manifest.dataset_size(_t(spark, tables_dir, "object_listing"), _t(spark, tables_dir, "feed_config"))


DATASET_SIZE_SQL = (
    "WITH s AS (SELECT f.feed_name, CAST(coalesce(sum(o.size_bytes), 0) AS BIGINT) AS size_bytes "
    "FROM feed_config f LEFT JOIN object_listing o ON starts_with(o.object_path, f.destination_prefix || '/') "
    "GROUP BY f.feed_name) SELECT feed_name, size_bytes, "
    + _BROUND.format(x="size_bytes")
    + " AS size_gib FROM s"
)


def listing_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing objects where the permissive pattern and the strict name rule disagree or reject."""
    return manifest.listing_anomalies(_t(spark, tables_dir, "object_listing"), _t(spark, tables_dir, "feed_config"))


LISTING_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT f.feed_name, o.object_path, {_LOOSE} IS NOT NULL AS ref_kept,
         coalesce(starts_with(n, f.filename || '-') AND length(n) = length(f.filename) + 15
           AND regexp_full_match(substr(n, length(f.filename) + 2), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.zip')
           AND try_strptime(substr(n, length(f.filename) + 2, 10), '%Y-%m-%d') IS NOT NULL, false) AS strict_kept
  FROM (SELECT *, regexp_extract(object_path, '[^/]*$') AS n FROM object_listing) o
  JOIN feed_config f ON starts_with(o.object_path, f.source_prefix || '/')
) WHERE NOT ref_kept OR NOT strict_kept
"""


def partition_file_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags pii, db and table for every data file of every published partition."""
    return manifest.partition_file_tags(_t(spark, tables_dir, "object_listing"), _t(spark, tables_dir, "feed_config"))


_PUBLISHED_SQL = """
pub AS (
  SELECT f.*, o.*,
         split_part(substr(o.object_path, length(f.destination_prefix || '/' || f.partitioning_column || '=') + 1), '/', 1)
           AS date_sent
  FROM object_listing o JOIN feed_config f
    ON starts_with(o.object_path, f.destination_prefix || '/' || f.partitioning_column || '=')
)
"""

PARTITION_FILE_TAGS_SQL = (
    "WITH"
    + _PUBLISHED_SQL
    + """
SELECT object_path, date_sent, 'pii' AS tag_key, 'false' AS tag_value FROM pub
UNION ALL SELECT object_path, date_sent, 'db', db_name FROM pub
UNION ALL SELECT object_path, date_sent, 'table', table_name FROM pub
"""
)


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published data files and bytes per feed and date partition."""
    return manifest.partition_inventory(_t(spark, tables_dir, "object_listing"), _t(spark, tables_dir, "feed_config"))


PARTITION_INVENTORY_SQL = (
    "WITH"
    + _PUBLISHED_SQL
    + """
SELECT feed_name, date_sent, CAST(count(*) AS BIGINT) AS files, CAST(sum(size_bytes) AS BIGINT) AS size_bytes,
       max(modified_at) AS last_modified
FROM pub GROUP BY feed_name, date_sent
"""
)


def ledger_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current item of every progress-ledger key."""
    return ledger.ledger_latest(_t(spark, tables_dir, "feed_ledger"))


LEDGER_LATEST_SQL = """
SELECT Correlation_Id, DataProduct, m.Latest_File, m.CumulativeSizeBytes, m.written_at FROM (
  SELECT Correlation_Id, DataProduct,
         max({'written_at': written_at, 'Latest_File': Latest_File, 'CumulativeSizeBytes': CumulativeSizeBytes}) AS m
  FROM feed_ledger GROUP BY ALL
)
"""


def next_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: archives pending after its last loaded one, and whether exactly one can load."""
    return ledger.next_snapshot(
        _t(spark, tables_dir, "feed_config"), _t(spark, tables_dir, "feed_ledger"), _t(spark, tables_dir, "object_listing")
    )


_LISTED_SQL = r"""
landing AS (
  SELECT f.feed_name, f.filename, f.Correlation_Id, f.DataProduct, o.*,
         regexp_extract(o.object_path, '[^/]*$') AS file_name
  FROM object_listing o JOIN feed_config f ON starts_with(o.object_path, f.source_prefix || '/')
),
listed AS (
  SELECT feed_name, Correlation_Id, DataProduct, file_name, max(modified_at) AS modified_at FROM landing
  WHERE starts_with(file_name, filename || '-') AND length(file_name) = length(filename) + 15
    AND regexp_full_match(substr(file_name, length(filename) + 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}\.zip')
    AND try_strptime(substr(file_name, length(filename) + 2, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
),
latest AS (
  SELECT Correlation_Id, DataProduct, max({'w': written_at, 'f': Latest_File}).f AS latest_file
  FROM feed_ledger GROUP BY ALL
),
pos AS (SELECT f.feed_name, f.Correlation_Id, f.DataProduct, l.latest_file FROM feed_config f LEFT JOIN latest l USING (Correlation_Id, DataProduct))
"""

NEXT_SNAPSHOT_SQL = (
    "WITH"
    + _LISTED_SQL
    + """,
per AS (
  SELECT p.feed_name, p.latest_file, count(l.file_name) AS listed,
         count(l.file_name) FILTER (WHERE p.latest_file IS NULL OR l.file_name > p.latest_file) AS pending,
         max(l.file_name) FILTER (WHERE p.latest_file IS NULL OR l.file_name > p.latest_file) AS newest
  FROM pos p LEFT JOIN listed l USING (feed_name) GROUP BY ALL
)
SELECT feed_name, latest_file, CAST(pending AS BIGINT) AS pending,
       CASE WHEN listed = 0 THEN 'no_files' WHEN pending = 0 THEN 'up_to_date' WHEN pending = 1 THEN 'one' ELSE 'backlog' END
         AS outcome,
       CASE WHEN pending = 1 THEN newest END AS next_file
FROM per
"""
)


def ledger_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger view after committing each feed's single pending archive with its size."""
    feeds = _t(spark, tables_dir, "feed_config")
    puts = _t(spark, tables_dir, "feed_ledger")
    listing = _t(spark, tables_dir, "object_listing")
    commits = ledger.pending_commits(feeds, puts, listing)
    return ledger.ledger_after_commits(puts, commits)


LEDGER_COMMIT_SQL = (
    "WITH"
    + _LISTED_SQL
    + """,
per AS (
  SELECT p.feed_name, p.Correlation_Id, p.DataProduct,
         count(l.file_name) FILTER (WHERE p.latest_file IS NULL OR l.file_name > p.latest_file) AS pending,
         max(l.file_name) FILTER (WHERE p.latest_file IS NULL OR l.file_name > p.latest_file) AS newest
  FROM pos p LEFT JOIN listed l USING (feed_name) GROUP BY ALL
),
sizes AS (
  SELECT f.feed_name, CAST(coalesce(sum(o.size_bytes), 0) AS BIGINT) AS size_bytes
  FROM feed_config f LEFT JOIN object_listing o ON starts_with(o.object_path, f.destination_prefix || '/')
  GROUP BY f.feed_name
),
commits AS (
  SELECT Correlation_Id, DataProduct, newest AS Latest_File, size_bytes
  FROM per JOIN sizes USING (feed_name) WHERE pending = 1
),
view AS (
  SELECT * FROM commits
  UNION ALL
  SELECT l.Correlation_Id, l.DataProduct, l.latest_file, NULL::BIGINT FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM commits c WHERE c.Correlation_Id = l.Correlation_Id AND c.DataProduct = l.DataProduct)
)
SELECT *, """
    + _BROUND.format(x="size_bytes")
    + " AS size_gib FROM view"
)


def ledger_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger key: retried puts, whether a feed uses it, and whether its file is still listed."""
    return ledger.ledger_audit(
        _t(spark, tables_dir, "feed_ledger"), _t(spark, tables_dir, "feed_config"), _t(spark, tables_dir, "object_listing")
    )


LEDGER_AUDIT_SQL = (
    "WITH"
    + _LISTED_SQL
    + f""",
kept AS (
  SELECT f.feed_name, f.Correlation_Id, f.DataProduct, {_LOOSE} AS file_name
  FROM object_listing o JOIN feed_config f ON starts_with(o.object_path, f.source_prefix || '/')
),
counts AS (
  SELECT Correlation_Id, DataProduct, sum(n) AS puts, count(*) AS distinct_puts
  FROM (SELECT *, count(*) AS n FROM feed_ledger GROUP BY ALL) GROUP BY ALL
)
SELECT c.Correlation_Id, c.DataProduct, CAST(puts AS BIGINT) AS puts, CAST(distinct_puts AS BIGINT) AS distinct_puts,
  EXISTS (SELECT 1 FROM feed_config f WHERE f.Correlation_Id = c.Correlation_Id AND f.DataProduct = c.DataProduct) AS has_feed,
  l.latest_file,
  EXISTS (SELECT 1 FROM kept k WHERE k.Correlation_Id = c.Correlation_Id AND k.DataProduct = c.DataProduct
          AND k.file_name = l.latest_file) AS latest_listed
FROM counts c JOIN latest l USING (Correlation_Id, DataProduct)
"""
)


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed archives that sort before the last loaded one and so will never load."""
    return ledger.late_file_report(
        _t(spark, tables_dir, "feed_config"), _t(spark, tables_dir, "feed_ledger"), _t(spark, tables_dir, "object_listing")
    )


LATE_FILE_REPORT_SQL = (
    "WITH"
    + _LISTED_SQL
    + """
SELECT l.feed_name, l.file_name, p.latest_file, l.modified_at
FROM listed l JOIN pos p USING (feed_name)
WHERE p.latest_file IS NOT NULL AND l.file_name < p.latest_file
  AND NOT EXISTS (SELECT 1 FROM feed_ledger g WHERE g.Correlation_Id = p.Correlation_Id
                  AND g.DataProduct = p.DataProduct AND g.Latest_File = l.file_name)
"""
)


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's declared columns in normalized form, flagging collisions."""
    return schema_checks.normalize_columns(_t(spark, tables_dir, "feed_config"))


def declared_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of each feed's declared column list."""
    return schema_checks.declared_schema_check(_t(spark, tables_dir, "feed_config"))


def load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded archive: hours between its landing and the first ledger put naming it."""
    return ledger.load_latency(
        _t(spark, tables_dir, "feed_config"), _t(spark, tables_dir, "feed_ledger"), _t(spark, tables_dir, "object_listing")
    )


LOAD_LATENCY_SQL = (
    "WITH"
    + _LISTED_SQL
    + """,
loads AS (
  SELECT f.feed_name, g.Latest_File AS file_name, min(g.written_at) AS loaded_at
  FROM feed_ledger g JOIN feed_config f USING (Correlation_Id, DataProduct) GROUP BY ALL
)
SELECT l.feed_name, l.file_name, l.modified_at AS landed_at, d.loaded_at,
       (epoch_us(d.loaded_at) - epoch_us(l.modified_at)) / 3.6e9 AS latency_hours
FROM listed l JOIN loads d USING (feed_name, file_name)
"""
)


# Declared columns in key order, with their types and normalized names.
_DECLARED_SQL = """
declared AS (
  SELECT feed_name, partitioning_column, cols, unnest(json_keys(cols)) AS declared_name,
         generate_subscripts(json_keys(cols), 1) AS position
  FROM feed_config WHERE json_valid(cols) AND json_type(cols) = 'OBJECT'
),
typed AS (
  SELECT *, json_extract_string(cols, '$."' || declared_name || '"') AS declared_type,
         json_type(cols, '$."' || declared_name || '"') AS value_type,
         replace(replace(declared_name, ' ', ''), '.', '_') AS normalized_name
  FROM declared
)
"""

NORMALIZE_COLUMNS_SQL = (
    "WITH"
    + _DECLARED_SQL
    + """
SELECT feed_name, CAST(position AS INTEGER) AS position, declared_name, declared_type, normalized_name,
       count(*) OVER (PARTITION BY feed_name, normalized_name) > 1 AS collides
FROM typed
"""
)

DECLARED_SCHEMA_CHECK_SQL = (
    "WITH"
    + _DECLARED_SQL
    + """,
per AS (
  SELECT feed_name, count(*) AS n, bool_and(value_type = 'VARCHAR') AS strings,
         bool_or(declared_type NOT IN ('string', 'int', 'date')) AS bad_type,
         count(DISTINCT normalized_name) < count(*) AS collision,
         bool_or(normalized_name = partitioning_column) AS clash
  FROM typed GROUP BY feed_name
),
checked AS (
  SELECT f.feed_name, p.n,
         CASE WHEN p.feed_name IS NULL OR NOT p.strings THEN 'bad_json'
              WHEN p.bad_type THEN 'bad_type' WHEN p.collision THEN 'name_collision'
              WHEN p.clash THEN 'partition_clash' END AS problem
  FROM feed_config f LEFT JOIN per p USING (feed_name)
)
SELECT feed_name, CASE WHEN problem = 'bad_json' THEN NULL ELSE CAST(n AS INTEGER) END AS columns,
       problem IS NULL AS valid, problem
FROM checked
"""
)


def feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed for the monthly check: ledger position, pending archives and outcome,
    published partitions, the newest partition and the published size."""
    feeds = _t(spark, tables_dir, "feed_config")
    listing = _t(spark, tables_dir, "object_listing")
    nxt = ledger.next_snapshot(feeds, _t(spark, tables_dir, "feed_ledger"), listing)
    size = manifest.dataset_size(listing, feeds)
    parts = manifest.partition_inventory(listing, feeds).groupBy("feed_name").agg(
        F.count("*").cast("bigint").alias("partitions"), F.max("date_sent").alias("last_partition")
    )
    out = nxt.join(size, "feed_name").join(parts, "feed_name", "left")
    return out.select(
        "feed_name",
        "latest_file",
        "pending",
        "outcome",
        "next_file",
        F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
        "last_partition",
        "size_bytes",
        "size_gib",
    )


FEED_STATUS_SQL = f"""
WITH n AS ({NEXT_SNAPSHOT_SQL}),
s AS ({DATASET_SIZE_SQL}),
p AS (SELECT feed_name, CAST(count(*) AS BIGINT) AS partitions, max(date_sent) AS last_partition
      FROM ({PARTITION_INVENTORY_SQL}) GROUP BY feed_name)
SELECT n.feed_name, n.latest_file, n.pending, n.outcome, n.next_file,
       CAST(coalesce(p.partitions, 0) AS BIGINT) AS partitions, p.last_partition, s.size_bytes, s.size_gib
FROM n JOIN s USING (feed_name) LEFT JOIN p USING (feed_name)
"""
