"""Chat formatting: the best branches of reply trees, each written as one conversation.

Paths from the root to a leaf are enumerated by self-joins that double the distance each time, so a
conversation of a thousand turns takes ten of them. Everything here is DataFrame operations.

A turn is written ``<|im_start|>role``, a new line, the text and ``<|im_end|>``. Inside roles and texts each
``<|`` gets a backslash between its characters, and one more if it has some already, so no text can
pose as a control string, and reading the turns back gives exactly the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import written

START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|n|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def as_reply_tree(conversations: DataFrame) -> DataFrame:
    """Conversations given by numbered turns as trees of one branch: each turn replies to the one before.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; turns with one number follow in the order of
    their roles and texts. Returns what ``format_branches`` takes.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    turns = conversations.select("conv_id", F.row_number().over(order).cast("long").alias("node_id"), "role", "text")
    parent = F.when(F.col("node_id") > 1, F.col("node_id") - 1)
    return turns.select("conv_id", "node_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def branch_paths(nodes: DataFrame) -> DataFrame:
    """Each leaf with all nodes on its path to the root: ``conv_id``, ``leaf``, ``node_id``, ``above`` (0 at the leaf).

    ``nodes`` has ``conv_id``, ``node_id`` and ``parent_id``, null at a root. Replies that answer each other, or
    themselves, in a circle lead to no root; they and all that reply to them give no path.
    """
    largest = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    up = written(nodes.where("parent_id IS NOT NULL").select("conv_id", "node_id", F.col("parent_id").alias("up")), "replies")
    jumps = []
    while up.head(1) and 1 << len(jumps) < largest:
        jumps.append(up)
        further = up.select(F.col("conv_id").alias("c"), F.col("node_id").alias("n"), F.col("up").alias("further"))
        match = up["conv_id"].eqNullSafe(further["c"]) & (up["up"] == further["n"])
        up = written(up.join(further, match).select("conv_id", "node_id", F.col("further").alias("up")), "replies")
    parents = nodes.select(F.col("conv_id").alias("c"), F.col("parent_id").alias("p"))
    leaves = nodes.join(parents, nodes["conv_id"].eqNullSafe(parents["c"]) & (nodes["node_id"] == parents["p"]), "left_anti")
    # What still leads up after as many steps as the tree has nodes is in a circle or below one.
    endless = up.select(F.col("conv_id").alias("c"), F.col("node_id").alias("n"))
    leaves = leaves.join(endless, leaves["conv_id"].eqNullSafe(endless["c"]) & (leaves["node_id"] == endless["n"]), "left_anti")
    paths = leaves.select("conv_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).cast("long").alias("above"))
    # The longest jumps first: every distance is one sum of different powers of two.
    for power in reversed(range(len(jumps))):
        jump = jumps[power].select(F.col("conv_id").alias("c"), F.col("node_id").alias("n"), "up")
        moved = paths.join(jump, paths["conv_id"].eqNullSafe(jump["c"]) & (paths["node_id"] == jump["n"]))
        moved = moved.select("conv_id", "leaf", F.col("up").alias("node_id"), (F.col("above") + (1 << power)).alias("above"))
        paths = written(paths.unionByName(moved), "paths")
    return paths


def format_branches(nodes: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """The ``branches`` best paths of each reply tree as conversations.

    ``nodes`` has ``conv_id``, ``node_id`` (unique in its tree), ``parent_id``, ``role``, ``text`` and
    ``score``. A path's score is the mean of its nodes'; a null score counts as 0, ties go to the smaller leaf.
    Returns ``conv_id``, ``branch`` (from 1), ``formatted`` and ``loss_mask``, the spans of the texts of the
    role ``learn_from`` as ``start`` and ``length`` in characters. Null roles and texts count as empty.
    """
    nodes = written(nodes.select("conv_id", "node_id", "parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")), "nodes")
    texts = nodes.select(F.col("conv_id").alias("c"), F.col("node_id").alias("n"), "role", "text", "score")
    paths = branch_paths(nodes)
    turns = paths.join(texts, paths["conv_id"].eqNullSafe(texts["c"]) & (paths["node_id"] == texts["n"]))
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", NEW_LINE)
    head, text = F.concat(F.lit(START), role, F.lit("\n")), escape(F.coalesce("text", F.lit("")))
    turns = turns.select("conv_id", "leaf", "above", "score", head.alias("head"), text.alias("body"), (F.col("role") == learn_from).alias("learn"))
    length = F.length("head") + F.length("body") + len(END) + 1
    before = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("above"))
    start = F.sum(length).over(before) - F.length("body") - len(END) - 1
    turns = turns.withColumn("start", start)
    turn = F.struct((-F.col("above")).alias("at"), F.concat("head", "body", F.lit(END + "\n")).alias("line"), "learn", "start", F.length("body").cast("long").alias("length"))
    gathered = turns.groupBy("conv_id", "leaf").agg(F.avg("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns"))
    best = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    mask = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return gathered.select("conv_id", best.alias("branch"), F.array_join(F.transform("turns", lambda t: t["line"]), "").alias("formatted"), mask.alias("loss_mask")).where(F.col("branch") <= branches)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    lines = F.split(formatted, r"<\|im_end\|>\n")
    lines = F.slice(lines, 1, F.size(lines) - 1)

    def turn(line: Column) -> Column:
        end = F.instr(line, "\n")
        role = F.replace(line.substr(F.lit(len(START) + 1), end - len(START) - 1), F.lit(NEW_LINE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(line.substr(end + 1, F.length(line))).alias("text"))

    return F.transform(lines, turn)


def read_masked(formatted: Column, mask: Column) -> Column:
    """The texts under a loss mask, in order."""
    return F.transform(mask, lambda m: unescape(formatted.substr((m["start"] + 1).cast("int"), m["length"].cast("int"))))
