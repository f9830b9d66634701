"""Quality rules: statistics of each text, and a decision list over them learned from labelled documents.

The list is a set of readable rules such as "symbols are over 12 % of the characters and no word is
repeated: reject". Sequential covering learns them one at a time. A rule grows threshold by threshold
on one part of the labelled rows, is pruned on the other part, and the rows it covers are set aside.
The result is an ordered Spark conditional expression, so judging documents needs no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import chunks, hash_pieces, repeated_before, text_bytes, words
from tidemark.workspace import written
from tidemark.llm.windows import gram_hashes, mix

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_punctuation", "n_digits"]
#: What the rules test: shares of words, lines or characters, so that a text's length alone doesn't decide.
FEATURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}
#: Labelled documents read for learning at most; those whose ids hash lowest are taken.
TRAINING_ROWS = 20_000


def _class(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_SYMBOL = _class(b"#*$%&|<>")
_UPPER = _class(bytes(range(ord("A"), ord("Z") + 1)))
_DIGIT = _class(b"0123456789")
_PUNCTUATION = _class(bytes(c for c in range(33, 127) if not chr(c).isalnum()))


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The ``STATISTICS`` of each text; a null text has no words."""
    data, offsets = text_bytes(column)
    starts, ends, before = words(data, offsets)
    per_doc = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    out = {"n_words": np.diff(before)}
    out["word_chars"] = per_doc((data & 0xC0) != 0x80) - per_doc((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    for name, members in (("n_symbols", _SYMBOL), ("n_upper", _UPPER), ("n_digits", _DIGIT), ("n_punctuation", _PUNCTUATION)):
        out[name] = per_doc(members[data])
    # Lines with a word in them.
    breaks = np.unique(np.concatenate([offsets, np.flatnonzero(data == 0x0A) + 1]))
    line = np.unique(np.searchsorted(breaks, starts, side="right") - 1)
    begin, end = breaks[line], breaks[np.minimum(line + 1, len(breaks) - 1)]
    end = end - (data[end - 1] == 0x0A) if len(end) else end
    doc = np.searchsorted(offsets, begin, side="right") - 1
    out["n_lines"] = np.bincount(doc, minlength=len(column))
    out["n_dup_lines"] = np.bincount(doc[repeated_before(doc, hash_pieces(data, begin, end))], minlength=len(column))
    # Words in a three-word window that the text holds twice or more.
    covered = np.zeros(len(starts), bool)
    if len(starts) >= 3:
        owner = np.repeat(np.arange(len(column)), out["n_words"])
        at = np.flatnonzero(owner[2:] == owner[:-2])
        key = gram_hashes(hash_pieces(data, starts, ends), 3)[at] ^ mix(owner[at].astype(np.uint64))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = at[np.concatenate([order[1:][same], order[:-1][same]])]
        for n in range(3):
            covered[again + n] = True
    out["n_repeat_words"] = np.diff(np.concatenate([[0], np.cumsum(covered)])[before])
    return out


def with_statistics(docs: DataFrame, text_column: str = "text", report: str = "statistics") -> DataFrame:
    """The documents with a struct ``report`` of ``STATISTICS``; a given column of that name is replaced."""
    docs = docs.drop(report)
    schema = T.StructType([*docs.schema.fields, T.StructField(report, T.StructType([T.StructField(n, T.LongType()) for n in STATISTICS]))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, z in chunks(batch.column(text_column)):
                part = batch.slice(a, z - a)
                found = text_statistics(part.column(text_column))
                struct = pa.StructArray.from_arrays([pa.array(found[n], pa.int64()) for n in STATISTICS], STATISTICS)
                yield pa.RecordBatch.from_arrays([*part.columns, struct], [*part.schema.names, report])

    return docs.mapInArrow(add, schema)


class Test(NamedTuple):
    """``feature > threshold`` or, if not ``above``, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.feature] > self.threshold) == self.above

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = list[Test]


def _covers(rule: Rule, table: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for test in rule:
        among = among & test.holds(table)
    return among


def _best_test(table: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> tuple[float, Test | None]:
    """The test that gains most information about bad documents, by FOIL's measure."""
    best, chosen = 0.0, None
    base = np.log2(max(bad[among].mean(), 1e-9))
    for feature, values in table.items():
        values = values[among]
        order = np.argsort(values, kind="stable")
        values, hits = values[order], np.cumsum(bad[among][order])
        cut = np.flatnonzero(values[1:] > values[:-1])
        for above in (False, True):
            p = hits[-1] - hits[cut] if above else hits[cut]
            n = len(values) - 1 - cut if above else cut + 1
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - base)
            if len(gain) and gain.max() > best + 1e-9:
                i = cut[gain.argmax()]
                best, chosen = gain.max(), Test(feature, above, float((values[i] + values[i + 1]) / 2))
    return best, chosen


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, most_rules: int = 20) -> list[Rule]:
    """Ordered rules that reject bad rows; every third row is kept for pruning.

    Learning ends with a rule that is right for less than ``least_precision`` of the pruning rows it
    covers, or that covers none of their bad rows: when in doubt, a document stays.
    """
    prune = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most_rules and (bad & left & ~prune).any():
        rule: Rule = []
        among = left & ~prune
        while len(rule) < 4 and not bad[among].all():
            _, test = _best_test(table, bad, among)
            if test is None:
                break
            rule.append(test)
            among = among & test.holds(table)
        worth = []
        for size in range(1, len(rule) + 1):
            hit = bad[_covers(rule[:size], table, left & prune)]
            worth.append((2 * hit.sum() - len(hit)) / max(1, len(hit)))
        rule = rule[: int(np.argmax(worth)) + 1] if worth else rule
        hit = bad[_covers(rule, table, left & prune)]
        if not rule or not hit.any() or hit.mean() < least_precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, table, left)
    return rules


def rejected_by(rules: list[Rule], report: str = "statistics") -> Column:
    """The number of the first rule that rejects a document with the given statistics, else null."""
    statistics = {name: f"{report}.{name}" for name in STATISTICS}
    out = None
    for number, rule in enumerate(rules, 1):
        text = " AND ".join(test.sql() for test in rule)
        for name in sorted(statistics, key=len, reverse=True):
            text = text.replace(name, f"`{report}`.`{name}`")
        out = F.when(F.expr(text), number) if out is None else out.when(F.expr(text), number)
    return F.lit(None).cast("int") if out is None else out


def learn_from_labels(statistics: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, report: str = "statistics") -> list[Rule]:
    """Learn rules from the documents that ``labels`` gives a ``quality`` of 0 (bad) or 1.

    ``statistics`` needs ``doc_id`` and the struct of ``with_statistics``. Null ids and null labels
    teach nothing. At most ``rows`` documents are read, those whose ids hash lowest.
    """
    labels = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = (
        statistics.select("doc_id", *(F.col(report)[n].alias(n) for n in STATISTICS)).join(labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        .select(*(F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()), "quality").toPandas()
    )
    return learn_rules({n: sample[n].to_numpy(float) for n in FEATURES}, sample["quality"].to_numpy() == 0)


def base_failed(report: str = "statistics") -> Column:
    """Too short to judge (under 50 words), or over half of the words in repeated three-word windows."""
    n_words, repeated = F.col(report)["n_words"], F.col(report)["n_repeat_words"]
    return (n_words < 50) | (100 * repeated > 50 * n_words)


def saved_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each document, written to the shared folder so that they are made once."""
    return written(with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics"), "quality")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its id, ``statistics``, ``base_failed`` and the number of the ``rule`` that rejects it, if any."""
    saved = saved_statistics(docs)
    rules = learn_from_labels(saved, labels)
    return saved.select("*", base_failed().alias("base_failed"), rejected_by(rules).alias("rule"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the base limits nor the learned rules reject, with all their columns.

    A null text has no words and is rejected. Documents with a null id are judged like others but teach nothing.
    """
    labelled = docs.select("doc_id").join(labels.where("quality IS NOT NULL").select("doc_id").distinct(), "doc_id")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).distinct()
    rules = learn_from_labels(with_statistics(docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi")), labels)
    return with_statistics(docs, report="_quality").where(~base_failed("_quality") & rejected_by(rules, "_quality").isNull()).select(docs.columns)
