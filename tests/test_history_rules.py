"""The rules of a first-seen history, on small snapshots made up for the test."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tidemark.operators import delta, history, publish
from tidemark.operators.history import HistoryStore
from tidemark.sources import csv_scan
from tidemark.workspace import scratch_path

COLS = ["name", "number", "city"]
SCHEMA = "source_file string, name string, number string, city string"


def _rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_deliveries_read_from_csv(spark, tmp_path):
    # Made up for the test: boats and their berths in two harbour lists.
    spring = 'Boat, Berth,Length.M, Paid\n"Heron", "B7", "9", "yes"\n"Tern", "B8", "12", ""\n"Gull, old", "C1", "7", "no"\n'
    autumn = 'Boat, Berth,Length.M, Paid\n"Tern", "B8", "12", ""\n"Heron", "D2", "9", "yes"\n"Plover", "C1", "6", "no"\n"Plover", "C1", "6", "no"\n'
    kinds = {"Boat": T.StringType(), "Berth": T.StringType(), "Length.M": T.IntegerType(), "Paid": T.StringType()}
    schema = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])

    def read(name, text):
        (tmp_path / name).write_text(text)
        df = csv_scan.normalize_columns(csv_scan.csv_strict_scan(spark, [str(tmp_path / name)], schema))
        csv_scan.force_parse(df)
        return df

    new = delta.subtract_history(read("autumn.csv", autumn), read("spring.csv", spring))
    got = delta.stamp_partition(new, "2022-10-15")
    assert got.columns == ["Boat", "Berth", "Length_M", "Paid", "date_sent"]
    assert {tuple(r) for r in got.collect()} == {("Heron", "D2", 9, "yes", "2022-10-15"), ("Plover", "C1", 6, "no", "2022-10-15")}
    assert got.count() == 2


def test_history_rules(spark):
    rows = _rows(
        spark,
        [
            # first load: repeats kept, NULL and '' are different values
            ("F-2024-01-01.zip", "A", "1", None),
            ("F-2024-01-01.zip", "A", "1", None),
            ("F-2024-01-01.zip", "B", "2", ""),
            # second load: an update, a case-only change, a repeat of a seen row, a new repeat
            ("F-2024-02-01.zip", "A", "1", "LEEDS"),
            ("F-2024-02-01.zip", "b", "2", ""),
            ("F-2024-02-01.zip", "A", "1", None),
            ("F-2024-02-01.zip", "C", "3", "YORK"),
            ("F-2024-02-01.zip", "C", "3", "YORK"),
            # third load: A goes back to its first value (A-B-A), B's trailing space is new
            ("F-2024-03-01.zip", "A", "1", None),
            ("F-2024-03-01.zip", "B ", "2", ""),
        ],
    )
    got = Counter(tuple(r) for r in delta.first_seen_rows(rows).collect())
    assert got == Counter(
        {
            ("A", "1", None, "2024-01-01"): 2,
            ("B", "2", "", "2024-01-01"): 1,
            ("A", "1", "LEEDS", "2024-02-01"): 1,
            ("b", "2", "", "2024-02-01"): 1,
            ("C", "3", "YORK", "2024-02-01"): 1,
            ("B ", "2", "", "2024-03-01"): 1,
        }
    )


def test_tagging_one_partition_leaves_the_others(spark):
    root = scratch_path(spark, "tags")
    store = HistoryStore(f"{root}/hist", T.StructType([T.StructField(c, T.StringType()) for c in COLS]))
    stamped = _rows(spark, [("F-2024-01-01.zip", "A", "1", "x"), ("F-2024-02-01.zip", "B", "2", "y"), ("F-2024-03-01.zip", "C", "3", "z")])
    history.write_partitions(delta.stamp_by_file_name(stamped), store)
    publish.write_partition_tags(spark, store, f"{root}/tags", "db", "t", "2024-02-01")
    tags = publish.read_tags(spark, f"{root}/tags")
    assert {r[0] for r in tags.select("date_sent").distinct().collect()} == {"2024-02-01"}
    assert sorted((r["tag_key"], r["tag_value"]) for r in tags.collect()) == [("db", "db"), ("pii", "false"), ("table", "t")]


def model(snapshots: list[list[tuple]]) -> Counter:
    """Load snapshots in order the slow way; the first load keeps its repeats."""
    stored: list[tuple] = []
    for i, snap in enumerate(snapshots):
        d = f"2024-{i + 1:02d}-01"
        new = list(snap) if not stored else sorted(set(snap) - {r[:-1] for r in stored}, key=repr)
        stored += [r + (d,) for r in new]
    return Counter(stored)


VALUE = st.sampled_from(["a", "A", "", " a", None])
ROW = st.tuples(VALUE, VALUE, VALUE)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(ROW, min_size=0, max_size=6), min_size=1, max_size=4))
def test_backfill_equals_loading_in_order(spark, snapshots):
    data = [(f"F-2024-{i + 1:02d}-01.zip", *r) for i, snap in enumerate(snapshots) for r in snap]
    if not data:
        return
    rows = _rows(spark, data)
    # files that delivered no rows do not exist for the backfill
    present = [snap for snap in snapshots if snap]
    dates = sorted({re.match(r"F-(.*)\.zip", f).group(1) for f, *_ in data})
    want = Counter()
    for r, n in model(present).items():
        want[r[:-1] + (dates[int(r[-1][5:7]) - 1],)] += n
    got = Counter(tuple(r) for r in delta.first_seen_rows(rows).collect())
    assert got == want


def test_difference_tells_null_from_values(spark):
    schema = "a string, b string"
    snapshot = spark.createDataFrame([("x", None), (None, "x"), ("y", "y"), ("y", "y"), (None, None)], schema)
    hist = spark.createDataFrame([(None, "x"), ("y", "y"), ("", None)], schema)
    got = Counter(tuple(r) for r in delta.subtract_history(snapshot, hist).collect())
    assert got == Counter({("x", None): 1, (None, None): 1})


def test_union_snapshots_stacks_by_position(spark):
    import pytest

    a = spark.createDataFrame([("x", "1"), ("x", "1")], "name string, number string")
    b = spark.createDataFrame([("2", "y")], "number string, name string")
    got = delta.union_snapshots([a, b])
    assert got.columns == ["name", "number"]
    assert sorted(tuple(r) for r in got.collect()) == [("2", "y"), ("x", "1"), ("x", "1")]
    with pytest.raises(ValueError):
        delta.union_snapshots([])
    with pytest.raises(ValueError):
        delta.union_snapshots([a, spark.createDataFrame([("z",)], "name string")])


def test_republishing_moves_the_table_to_the_new_store(spark):
    cols = T.StructType([T.StructField(c, T.StringType()) for c in COLS])
    for label, data in (("first", [("F-2024-01-01.zip", "A", "1", "x"), ("F-2024-02-01.zip", "B", "2", "y")]),
                        ("second", [("F-2024-03-01.zip", "C", "3", "z")])):
        store = HistoryStore(f"{scratch_path(spark, label)}/hist", cols)
        history.write_partitions(delta.stamp_by_file_name(_rows(spark, data)), store)
        name = publish.publish_table(spark, store, "move_db", "move_t")
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    assert parts == ["date_sent=2024-03-01"]
    assert [tuple(r) for r in spark.table(name).collect()] == [("C", "3", "z", "2024-03-01")]
