"""Sets of numbers kept as bits, over several columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators.bitsets import Bitset


def test_sets_of_any_size(spark):
    sets = {"a": {1, 62, 63, 124, 125, 200}, "b": {62}, "c": {63}, "d": set(range(1, 201))}
    rows = spark.createDataFrame([(k, n) for k, s in sets.items() for n in s for _ in range(2)], "k string, n int")
    held = Bitset(200)
    got = rows.groupBy("k").agg(*held.gathered("n")).select("k", held.size().alias("size"), held.numbers().alias("numbers"))
    assert {r.k: (r["size"], r.numbers) for r in got.collect()} == {k: (len(s), sorted(s)) for k, s in sets.items()}
    both = rows.where("k IN ('b', 'c')").groupBy("k").agg(*held.gathered("n")).groupBy(F.lit(1)).agg(*held.united()).select(held.numbers())
    assert both.first()[0] == [62, 63]
