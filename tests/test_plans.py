"""Properties of the physical plans that the library's scaling relies on."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tidemark.operators import delta, history, register
from tidemark.plans import control_jobs, history_jobs, register_jobs
from tidemark.workspace import read_table


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_snapshot_delta_is_one_hash_aggregation(spark, tables_dir):
    p = plan(register_jobs.snapshot_delta(spark, tables_dir))
    assert "HashAggregate" in p and "SortAggregate" not in p
    # the delivered rows are shuffled once, by the aggregation keys
    assert p.count("Exchange hashpartitioning(CompanyName") == 1


def test_monthly_diff_reads_each_side_once(spark, tables_dir):
    stores, _ = history_jobs.backfilled(spark, tables_dir, "plan")
    rows = read_table(spark, tables_dir, "register_rows")
    snap = rows.where(F.col("source_file") == "CompanyRegister-2024-12-01.zip").drop("source_file")
    earlier = history.history_before(spark, stores.history, "2024-12-01")
    p = plan(delta.subtract_history(snap, earlier))
    assert p.count("FileScan parquet") == 2, p
    assert "LeftAnti" in p and "NestedLoop" not in p
    assert not any("CompanyName" in line for line in p[p.index("LeftAnti") :].splitlines() if "Exchange" in line)  # digests are compared
    assert "PartitionFilters: [isnotnull(date_sent" in p


def test_listing_prefix_match_is_an_equi_join(spark, tables_dir):
    p = plan(control_jobs.file_manifest(spark, tables_dir))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "BroadcastHashJoin" in p or "SortMergeJoin" in p


def test_one_partition_is_read_for_one_date(spark, tables_dir):
    _, table = history_jobs.backfilled(spark, tables_dir, "prune")
    p = plan(spark.table(table).where(F.col("date_sent") == "2024-03-01").groupBy("date_sent").count())
    assert "PartitionFilters: [isnotnull(date_sent" in p and "2024-03-01" in p


def test_rows_are_gathered_in_hash_tables(spark, tables_dir):
    for job in (register_jobs.company_timeline, register_jobs.company_validity, register_jobs.delta_stats):
        plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan, job.__name__


def _shuffles(df) -> str:
    return "\n".join(line for line in plan(df).splitlines() if "Exchange" in line)


def test_counting_repeats_shuffles_digests(spark, tables_dir):
    assert "RegAddress" not in _shuffles(register_jobs.snapshot_duplicates(spark, tables_dir))


def test_counting_new_rows_holds_digests(spark, tables_dir):
    lines = plan(register_jobs.delta_stats(spark, tables_dir)).splitlines()
    assert not any("RegAddress" in line for line in lines if "Exchange" in line or "Aggregate" in line)


def test_finding_returned_rows_shuffles_digests(spark, tables_dir):
    assert "RegAddress" not in _shuffles(register_jobs.reverted_rows(spark, tables_dir))


def test_a_version_is_dealt_out_once_for_each_run_of_snapshots(spark):
    # Made-up register: company 1 stays as it is, company 2 is missing from the second snapshot.
    held = {"1": (1, 2, 3), "2": (1, 3)}
    rows = spark.createDataFrame([(f"R-2024-0{m}-01.zip", c, "x") for c, months in held.items() for m in months], "source_file string, CompanyNumber string, Name string")
    runs = register.version_runs(rows, delta.delivery_files(rows))
    assert sorted(tuple(r) for r in runs.collect()) == [("1", "x", 1, 3), ("2", "x", 1, 1), ("2", "x", 3, 3)]


def test_cosmetic_changes_deal_out_versions_not_snapshots(spark):
    # Made-up register: the name changes its case once, in the third of four snapshots.
    names = {1: "Ab", 2: "Ab", 3: "AB", 4: "AB"}
    rows = spark.createDataFrame([(f"R-2024-0{m}-01.zip", "1", n) for m, n in names.items()], "source_file string, CompanyNumber string, CompanyName string")
    found = register.cosmetic_changes(rows)
    assert [tuple(r) for r in found.collect()] == [("1", "2024-02-01", "2024-03-01", "CompanyName", "Ab", "AB")]
    gathered = [line for line in plan(found).splitlines() if "Aggregate(keys=[" in line and "_row" in line]
    assert gathered and not any("date_sent" in line for line in gathered)


def test_versions_are_dealt_out_once_as_one_text(spark, tables_dir):
    for job in (register_jobs.cosmetic_changes, register_jobs.company_change_log):
        shuffles = _shuffles(job(spark, tables_dir))
        assert "RegAddress" not in shuffles, job.__name__
        assert shuffles.count("Exchange hashpartitioning(CompanyNumber") == 1, job.__name__


def test_the_first_seen_history_groups_rows_after_the_shuffle(spark, tables_dir):
    lines = plan(delta.first_seen_rows(spark.read.parquet(f"{tables_dir}/register_rows.parquet"))).splitlines()
    shuffled = next(n for n, line in enumerate(lines) if "Exchange hashpartitioning(_row" in line)
    grouped = [n for n, line in enumerate(lines) if "Aggregate(keys=[_row" in line]
    assert grouped and max(grouped) < shuffled  # a plan reads from its last line up
