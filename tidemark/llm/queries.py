"""Each operator applied to a whole table, with a digest of its result: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chat import as_reply_tree, format_branches, read_masked, read_turns
from tidemark.llm.clustering import cluster_vectors
from tidemark.llm.importance import importance_ranks
from tidemark.llm.language_id import learn_languages, predict_languages
from tidemark.llm.line_index import remove_repeated_lines
from tidemark.llm.mixture import mixture_report
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality_rules import judge
from tidemark.llm.suffix_array import remove_repeated_bytes
from tidemark.llm.suffix_automaton import remove_repeated_passages
from tidemark.llm.vector_search import nearest_neighbours
from tidemark.workspace import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words the removal of repeated 50-word passages takes, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    words = F.btrim(F.regexp_replace("text", WHITE_SPACE, " "), F.lit(" "))
    return cut.select("doc_id", F.col("repeats.size").alias("n_words"), F.col("repeats.removed").alias("n_removed"), F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes the removal of repeated 50-byte strings takes, and a digest of the rest."""
    cut = remove_repeated_bytes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    report = F.col("repeats")
    return cut.select("doc_id", report["size"].alias("n_bytes"), report["removed"].alias("n_removed"), report["spans"].alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its word statistics and whether the quality rules, learned from ``labels``, keep it."""
    judged = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    counts = [F.col("statistics")[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document, or piece of a long one, in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that the mix of sources takes from it."""
    report = mixture_report(read_table(spark, tables_dir, "documents"))
    return report.select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that never sees a quarter of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and whether it is the one that stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document's words resemble those of ``benchmark``, and its rank among the tenth that is drawn."""
    ranks = importance_ranks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return ranks.select("doc_id", *(F.col("importance")[n].alias(n) for n in ("n_features", "weight", "score")), "rank")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines go because an earlier document has them, and a digest of the rest."""
    cut = remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cut.select("doc_id", F.col("repeats")["lines"].alias("n_lines"), F.col("repeats")["dropped"].alias("n_dropped"), kept.alias("kept_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each vector and its squared distance from the centroid, with the totals of the clusters."""
    found, clusters = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    rows = [(i, inertia, sum(clusters.inertias), ",".join(map(str, c))) for i, (c, inertia) in enumerate(zip(clusters.centroids, clusters.inertias, strict=True))]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    joined = found.join(F.broadcast(totals), "cluster")  # one row for each centroid
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the text to learn from, read back from the formatted text."""
    done = format_branches(as_reply_tree(conversations))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = done.select("conv_id", turns.alias("turns"), F.array_join(read_masked(F.col("formatted"), F.col("loss_mask")), "").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.array_join("turns", "")).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"), "formatted_chars")
