"""Mixing of sources to target sizes by entropy balancing.

Every source gets a target in words. The document rates that meet it while staying closest to one copy
each, in relative entropy, are exponential in the document's size: min(2, exp(lambda * size)). Newton steps on the
convex dual find each source's lambda. A step is one aggregation over counts per source and size.
Rates are then rounded into whole copies, largest documents first, each taking up the rounding error
of those before it. What stays open is less than the smallest documents' size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import written

WORD = r"[^\x20\x09-\x0D]+"
#: Sources in code point order take these weights in turn.
WEIGHTS = (3, 1, 2)
TOTAL_SHARE, MOST_COPIES = 1.5, 2
#: Documents rounded together, on average.
GROUP_DOCUMENTS = 20_000
MOST_STEPS = 60


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    The targets share ``TOTAL_SHARE`` of all words by weight. None exceeds ``MOST_COPIES`` times its
    source's words; the excess goes to the others by weight, until none exceeds.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int")))
    most = MOST_COPIES * F.col("source_size")
    by_room = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    smaller = F.coalesce(F.sum(most).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    # Sources fill up in the order of their room per weight; the first that doesn't sets the level for the rest.
    level = weighted.withColumn("level", (TOTAL_SHARE * total - smaller) / rest)
    level = level.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= most, F.col("level"))).over(Window.partitionBy()))
    return level.select("source", "source_size", "rows", F.least(most.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The ``targets`` with ``unit``, the mean size, and ``tilt``, lambda for sizes in that unit."""
    counts = written(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    unit = F.greatest(F.col("source_size") / F.col("rows"), F.lit(1e-9))
    state = targets.select("*", unit.alias("unit"), F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(False).alias("met"))
    state = written(state, "tilts")
    columns = state.columns
    for _ in range(MOST_STEPS):
        rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(50.0)))
        words = F.col("n") * F.col("size")
        free = rate < MOST_COPIES
        step = counts.join(state, counts["source"].eqNullSafe(state["source"])).groupBy(*(state[c] for c in columns)).agg(
            F.sum(words * F.least(rate, F.lit(float(MOST_COPIES)))).alias("taken"),
            F.sum(F.when(free, words * rate * F.col("size") / F.col("unit")).otherwise(0.0)).alias("slope"),
        )
        over = F.col("taken") - F.col("target")
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("tilt") - over / F.col("slope"))
        wide = F.when(high >= 1e6, 2 * F.greatest(low, F.lit(0.0)) + 1).when(low <= -1e6, 2 * F.least(high, F.lit(0.0)) - 1).otherwise((low + high) / 2)
        inside = (newton > low) & (newton < high) & (F.abs(newton - F.col("tilt")) < 20)
        # A source that must double can't: its tilt has reached the end.
        met = (F.abs(over) <= 1e-6 * F.col("source_size")) | (F.col("tilt") > 1e5)
        step = step.select(*(c for c in columns if c not in ("tilt", "low", "high", "met")), F.when(met, F.col("tilt")).when(inside, newton).otherwise(wide).alias("tilt"), low.alias("low"), high.alias("high"), met.alias("met"))
        state = written(step.select(columns), "tilts")
        if not state.where("NOT met").head(1):
            break
    else:
        raise RuntimeError(f"{MOST_STEPS} steps did not bring every source to its target")
    return state.drop("low", "high", "met")


def _round(table: pa.Table) -> pa.Table:
    size, rows, rate = (table.column(c).to_numpy() for c in ("size", "rows", "rate"))
    copies = np.ones(len(size), np.int64)
    owed = 0.0
    for i in np.lexsort((table.column("deal").to_numpy(), -size)).tolist():
        words = int(size[i]) * int(rows[i])
        if words:
            owed += rate[i] * words
            copies[i] = min(MOST_COPIES, max(0, round(owed / words)))
            owed -= words * int(copies[i])
    return table.select(["doc_id", "source", "size", "source_size", "target", "rate"]).append_column("copies", pa.array(copies))


def plan_mixture(sizes: DataFrame) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate``, ``copies``.

    ``sizes`` is a stored table of ``doc_id``, ``source`` and ``size``. Rows equal in all three share one
    decision and one row. Documents without words are taken once. The same input gives the same result.
    """
    planned = tilts(sizes, source_targets(sizes)).withColumnRenamed("source", "_source")
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n"))
    groups = F.ceil(F.col("rows") / GROUP_DOCUMENTS)
    rate = F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.lit(50.0))), F.lit(float(MOST_COPIES)))
    deal = F.xxhash64("doc_id", "size")
    dealt = units.join(planned, F.col("source").eqNullSafe(F.col("_source"))).select("doc_id", "source", "size", "source_size", "target", rate.alias("rate"), F.col("n").alias("rows"), deal.alias("deal"), F.pmod(deal, groups).alias("part"))
    schema = f"doc_id {sizes.schema['doc_id'].dataType.simpleString()}, source {sizes.schema['source'].dataType.simpleString()}, size long, source_size long, target double, rate double, copies long"
    return dealt.groupBy("source", "part").applyInArrow(_round, schema)


def document_sizes(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", word_count("text").alias("size")), "documents")


def mixture_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``plan_mixture``'s columns and ``taken``, its words in the mix, repeats counted."""
    sizes = document_sizes(docs)
    return _with_copies(sizes, plan_mixture(sizes)).withColumn("taken", F.col("copies") * F.col("size"))


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` of ``doc_id``, ``source`` and ``size``, each with the other columns of its row in ``plan``."""
    keys = ["doc_id", "source", "size"]
    plan = plan.select(*(F.col(k).alias(f"_plan_{k}") for k in keys), *(c for c in plan.columns if c not in keys))
    match = [F.col(k).eqNullSafe(F.col(f"_plan_{k}")) for k in keys]
    return rows.join(plan, match).drop(*(f"_plan_{k}" for k in keys))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with all their columns; those taken twice come twice."""
    sizes = document_sizes(docs)
    plan = plan_mixture(sizes).where("copies > 0").select("doc_id", "source", "size", "copies")
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("_row"))
    copied = _with_copies(rows, plan).select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return copied.select("_row.*")
