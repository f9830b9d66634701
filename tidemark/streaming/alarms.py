"""Alarms with a state over a stream of events: when each went on and off, and a notification each time it goes on.

The state of an alarm is its list of runs: unbroken stretches of minutes with a match each. A match starts a run,
prolongs one, or, if it comes late, joins two. There is no watermark, so it counts however late it comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.alarms import episode_rows, match_rule_table
from tidemark.streaming.events import latest_rows

_RUN = "rule string, subject string, notification string, first long, last long, matches long, went_on boolean"
_STATE = "first array<long>, last array<long>, matches array<long>"


def joined_runs(first: np.ndarray, last: np.ndarray, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of minutes in order, with those joined that overlap or follow each other without a gap."""
    order = np.argsort(first, kind="stable")
    first, last, matches = first[order], np.maximum.accumulate(last[order]), matches[order]
    begin = np.flatnonzero(np.concatenate([[True], first[1:] > last[:-1] + 1]))
    return first[begin], last[np.append(begin[1:], len(first)) - 1], np.add.reduceat(matches, begin)


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in an alarm's new matches; gives the runs that changed, and those that are no more, with no matches."""
    minutes, counts = np.unique(np.concatenate([b["minute"].to_numpy(np.int64) for b in batches]), return_counts=True)
    before = [np.array(x, np.int64) for x in state.get] if state.exists else [np.empty(0, np.int64)] * 3
    runs = joined_runs(*(np.concatenate(x) for x in zip(before, (minutes, minutes, counts), strict=True)))
    state.update(tuple(x.tolist() for x in runs))
    old = dict(zip(before[0].tolist(), zip(before[1].tolist(), before[2].tolist(), strict=True), strict=True))
    new = dict(zip(runs[0].tolist(), zip(runs[1].tolist(), runs[2].tolist(), strict=True), strict=True))
    starts = np.sort(before[0])
    rows = []
    for first, (last, matches) in new.items():
        if old.get(first) != (last, matches):
            at = np.searchsorted(starts, first)
            rows.append((*key, first, last, matches, not (at < len(starts) and starts[at] <= last)))
    rows += [(*key, first, last, 0, False) for first, (last, _) in old.items() if first not in new]
    yield pd.DataFrame(rows, columns=["rule", "subject", "notification", "first", "last", "matches", "went_on"])


def alarm_runs(stream: DataFrame, rules: DataFrame) -> DataFrame:
    """The changes of all alarms' runs, for :func:`tidemark.streaming.events.start_versioned`.

    Rows where ``went_on`` is true are the notifications to send: an alarm that stays on gives no other.
    """
    matches = match_rule_table(stream, rules).dropDuplicates(["id", "rule", "subject"])
    minutes = matches.select("rule", "subject", "notification", F.floor(F.unix_seconds("time") / 60).alias("minute"))
    return minutes.groupBy("rule", "subject", "notification").applyInPandasWithState(_advance, _RUN, _STATE, "update", GroupStateTimeout.NoTimeout)


def alarm_episodes(spark: SparkSession, sink: str) -> DataFrame:
    """The alarms' episodes so far, from what a stream of :func:`alarm_runs` wrote to ``sink``."""
    return episode_rows(latest_rows(spark, sink, ["rule", "subject", "first"]).where("matches > 0"))
