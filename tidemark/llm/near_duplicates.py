"""Near-duplicate documents through b-bit MinHash.

A document is the set of its shingles of ``SHINGLE`` lower-case words. Each of ``MINIMA`` hash functions
keeps the smallest hash of the set. Documents whose minima agree in a whole band are candidates. Of
every minimum the two lowest bits are packed into a signature. Equal bits, less those that are equal
by chance, estimate the similarity, and only candidates that come near the threshold are confirmed on
their full sets.

Large groups of copies would make a square number of pairs. So equal sets are merged first. Then, for a
few rounds, each band has one random leader, and each set is confirmed against the leader most like it;
links join sets into groups. Where the members of a band still belong to different groups after that,
their full sets are compared block by block, and one link between two groups is returned, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import chunks, hash_pieces, text_bytes, words
from tidemark.llm.components import connected_components
from tidemark.workspace import written
from tidemark.llm.windows import gram_hashes, mix

SHINGLE = 5
#: 32 bands of 4: two sets that share three quarters miss all bands in 5 of a million cases.
MINIMA, BAND = 128, 4
#: Estimates under this are not confirmed. It lies over five standard errors below the threshold of 0.75.
LEAST_ESTIMATE = 0.5
LEADER_ROUNDS = 2
#: Members of a band, and bytes of their texts, that one task compares. Larger bands are cut into blocks of half
#: as much, and each pair of blocks compared.
BLOCK, BLOCK_BYTES = 2048, 16 << 20
LAST_ID = 2**63 - 1
_FACTORS = np.random.default_rng(20000601).integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, one text after another, and each text's number of them.

    A text with fewer than ``SHINGLE`` words has its whole word sequence as one shingle; one without
    words, and a null, has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, before = words(data, offsets)
    codes = hash_pieces(data, starts, ends, lower=True)
    count = np.diff(before)
    owner = np.repeat(np.arange(len(column)), count)
    grams = gram_hashes(codes, SHINGLE) if len(codes) >= SHINGLE else codes[:0]
    fits = owner[SHINGLE - 1 :] == owner[: len(grams)]
    doc, value = owner[: len(grams)][fits], grams[fits]
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    whole = [gram_hashes(codes[before[i] : before[i + 1]], int(count[i]))[0] for i in short]
    doc, value = np.concatenate([doc, short]), np.concatenate([value, np.array(whole, np.uint64)])
    order = np.argsort(value ^ mix(doc.astype(np.uint64)), kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = (value[order[1:]] != value[order[:-1]]) | (doc[order[1:]] != doc[order[:-1]])
    keep = order[fresh]
    keep = keep[np.argsort(doc[keep], kind="stable")]
    return value[keep], np.bincount(doc[keep], minlength=len(column))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, z in chunks(batch.column("text")):
            values, sizes = shingle_sets(batch.column("text").slice(a, z - a))
            full = np.flatnonzero(sizes)
            first = (np.cumsum(sizes) - sizes)[full]
            minima = np.zeros((MINIMA, len(full)), np.uint64)
            if len(full):
                for n, factor in enumerate(_FACTORS):
                    minima[n] = np.minimum.reduceat(values * factor, first)
            bands = np.zeros((MINIMA // BAND, len(full)), np.uint64)
            for n in range(BAND):
                bands = mix(bands * np.uint64(31) + minima[n::BAND])
            bands = mix(bands + np.arange(MINIMA // BAND, dtype=np.uint64)[:, None])
            low = minima ^ (minima >> np.uint64(23))
            planes = [np.packbits((low >> np.uint64(n) & np.uint64(1)).astype(np.uint8), axis=0) for n in range(2)]
            planes = np.concatenate([np.ascontiguousarray(p.T).view(np.int64) for p in planes], axis=1)
            both = [np.add.reduceat(mix(values + np.uint64(n)), first) if len(full) else values for n in (1, 2)]

            def spread(rows: np.ndarray) -> pa.Array:  # null for texts without shingles
                at = np.full(len(sizes), len(full))
                at[full] = np.arange(len(full))
                width = rows.shape[1]
                lists = pa.ListArray.from_arrays(np.arange(0, len(rows) * width + 1, width, dtype=np.int32), pa.array(rows.ravel()))
                return lists.take(pa.array(at, mask=at == len(full)))

            yield pa.record_batch(
                [batch.column("id").slice(a, z - a), pa.array(sizes, pa.int64()), spread(np.stack(both, 1).view(np.int64)), spread(planes), spread(np.ascontiguousarray(bands.T).view(np.int64))],
                names=["id", "n_shingles", "set_hash", "planes", "bands"],
            )


def estimate(a: Column, b: Column) -> Column:
    """The similarity that two signatures speak for; different minima share both bits in a quarter of cases."""
    differ = sum(F.bit_count(a[n].bitwiseXOR(b[n]).bitwiseOR(a[n + 2].bitwiseXOR(b[n + 2]))) for n in range(2))
    return 1 - differ / F.lit(MINIMA * 0.75)


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets share ``percent`` of their union or more."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z in chunks(batch.column("text_a")):
                part = batch.slice(a, z - a)
                marked, total = [], 0
                for name in ("text_a", "text_b"):
                    values, sizes = shingle_sets(part.column(name))
                    marked.append(np.stack([np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64), values]))
                    total = total + sizes
                row, value = np.concatenate(marked, axis=1)
                order = np.lexsort((value, row))
                row, value = row[order], value[order]
                shared = np.bincount(row[1:][(row[1:] == row[:-1]) & (value[1:] == value[:-1])].astype(np.int64), minlength=part.num_rows)
                linked = pa.array(100 * shared >= percent * (total - shared))
                yield pa.record_batch([part.column("a"), part.column("b")], names=["a", "b"]).filter(linked)

    with_text = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_text = with_text.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_text.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _compare_block(table: pa.Table, percent: int) -> pa.Table:
    """One link for each pair of groups that similar members of a band connect, between its two blocks."""
    table = table.combine_chunks()
    values, sizes = shingle_sets(table.column("text"))
    _, values = np.unique(values, return_inverse=True)
    offsets = np.cumsum(sizes) - sizes
    ids, part, block = (table.column(c).to_numpy() for c in ("id", "part", "block"))
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    found: dict[tuple[int, int], tuple[int, int]] = {}
    held = np.zeros(len(values) + 1, np.int32)
    # Small groups ask; the largest group, whose members are linked already, only answers.
    groups, group, times = np.unique(part, return_inverse=True, return_counts=True)
    rank = np.lexsort((groups, times)).argsort()[group]
    for i in np.flatnonzero(rank < len(groups) - 1):
        others = np.flatnonzero((rank > rank[i]) & (np.minimum(block, block[i]) == low) & (np.maximum(block, block[i]) == high))
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        if not len(others):
            continue
        own = values[offsets[i] : offsets[i] + sizes[i]]
        held[own] = 1
        at = np.repeat(offsets[others] - np.cumsum(sizes[others]) + sizes[others], sizes[others]) + np.arange(sizes[others].sum())
        shared = np.add.reduceat(held[values[at]], np.cumsum(sizes[others]) - sizes[others])
        held[own] = 0
        for j in others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]:
            found.setdefault((part[i], part[j]), (ids[i], ids[j]))
    links = np.array(list(found.values()), np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def compare_bands(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the groups (``part``) that members of one ``band`` belong to."""
    weighed = members.join(texts.select("id", F.octet_length("text").alias("bytes")), "id")
    sizes = weighed.groupBy("band").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, "band").select("band", "id", "part", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("band", "id", "part", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return dealt.join(texts, "id").groupBy("band", "low", "high").applyInArrow(lambda t: _compare_block(t, percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets share ``percent`` of their union or more.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks that document.
    Texts without words are linked with nothing. Rows with one id count as one document; a null id
    counts as the largest and shows as null.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), "text")
    signed = written(docs.mapInArrow(_signatures, "id long, n_shingles long, set_hash array<long>, planes array<long>, bands array<long>"), "signatures")
    filled = signed.where("n_shingles > 0")
    same_set = ["n_shingles", F.col("set_hash")[0].alias("h0"), F.col("set_hash")[1].alias("h1")]
    sets = filled.groupBy(*same_set).agg(F.min("id").alias("set"))
    # Every set is looked at once, under its smallest document.
    chosen = filled.select("id", "planes", "bands", *same_set).join(sets, ["n_shingles", "h0", "h1"]).where("id = set").dropDuplicates(["id", "h0", "h1"])
    bands = chosen.select("id", F.explode("bands").alias("band"))
    filled_bands = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("band")
    members = written(bands.join(filled_bands, "band"), "members")
    involved = members.select("id").distinct()
    texts = written(docs.join(involved, "id"), "texts")
    planes = written(chosen.select("id", "planes").join(involved, "id"), "planes")

    def near(pairs: DataFrame) -> DataFrame:
        """Pairs whose signatures come near the threshold, with the estimate."""
        both = pairs.join(planes.select(F.col("id").alias("a"), F.col("planes").alias("pa")), "a").join(planes.select(F.col("id").alias("b"), F.col("planes").alias("pb")), "b")
        return both.select("a", "b", estimate(F.col("pa"), F.col("pb")).alias("near")).where(F.col("near") >= LEAST_ESTIMATE)

    def undecided(groups: DataFrame) -> DataFrame:
        """The members of bands that hold several groups, each with its group as ``part``."""
        grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select("band", "id", F.coalesce("component", "id").alias("part"))
        mixed = grouped.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("band")
        return written(grouped.join(mixed, "band"), "undecided")

    links = docs.sparkSession.createDataFrame([], "a long, b long")
    open_bands = members.withColumn("part", F.col("id"))
    for turn in range(LEADER_ROUNDS):
        leaders = open_bands.groupBy("band").agg(F.min_by(F.struct("id", "part"), F.xxhash64("id", F.lit(turn))).alias("leader"))
        pairs = near(open_bands.join(leaders, "band").where("part <> leader.part").select(F.col("id").alias("a"), F.col("leader.id").alias("b")).distinct())
        best = pairs.groupBy("a").agg(F.max_by("b", F.struct("near", "b")).alias("b"))
        links = links.unionByName(written(confirm(best, texts, percent), "confirmed"))
        open_bands = undecided(connected_components(links))
    links = links.unionByName(compare_bands(open_bands, texts, percent))
    same = filled.select("id", *same_set).join(sets, ["n_shingles", "h0", "h1"]).where("id <> set").select(F.col("id").alias("a"), F.col("set").alias("b"))
    groups = connected_components(links.unionByName(same))
    found = signed.select("id", "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left")
    shown = lambda c: F.when(c != LAST_ID, c)
    component = F.coalesce("component", "id")
    return found.select(shown(F.col("id")).alias("doc_id"), "n_shingles", shown(component).alias("component_id"), (F.col("id") == component).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents without near-duplicates of a document with a smaller id, with all their columns."""
    dropped = near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID)) == F.coalesce(dropped["doc_id"], F.lit(LAST_ID)), "left_anti")
