"""Shared beginnings of conversations as a tree, with totals for every branch.

Conversations that begin with the same turns share a path from the root. A node is
known by a 128-bit hash of its turns, each salted with its place, so paths are never
followed turn by turn, and a long conversation is spread over many tasks.

Totals over a node's branch are gathered by centroid decomposition. Every round
takes from each remaining part of the tree the node that holds about half of the
part's weight below it, adds the totals below it to the nodes between it and the top
of the part, and cuts the part there. Weights at least halve, so even a chain of
any length takes only logarithmically many rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.storage import stored
from cumulus.operators.joins import checked_broadcast

CHUNK = 100_000  # turns of one conversation that are numbered or hashed by one task
WORD = r"[^\x20\x09-\x0D]+"
ROOT = "struct(0L as a, 0L as b)"
NODE = "struct<a:long,b:long>"
MAX_BROADCAST = 1_000_000


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, position from 1, two hashes of role and text, words of the text).

    Turns are ordered by turn (null first), then role and text; a null role or text is
    an empty one. Rows are dealt by ranges of conversation and turn, so a very long
    conversation lies in several tasks, and texts move only once.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    dealt = (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                  role.alias("role"), text.alias("text"))
             .repartitionByRange("conv_id", F.col("turn").asc_nulls_first())
             .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
             .select("conv_id", F.monotonically_increasing_id().alias("at"),
                     F.xxhash64("role", "text").alias("h1"),
                     F.xxhash64("text", F.lit(7), "role").alias("h2"),
                     F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")))
    rows = stored(dealt, "turns").withColumn("task", F.shiftright("at", 33))
    parts = rows.groupBy("conv_id", "task").agg(F.min("at").alias("first"),
                                                F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = parts.select(F.col("conv_id").alias("_conv"), F.col("task").alias("_task"),
                          (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1)
                          .alias("shift"))
    return rows.join(starts, F.col("conv_id").eqNullSafe(F.col("_conv"))
                     & (F.col("task") == F.col("_task"))) \
        .select("conv_id", (F.col("at") + F.col("shift")).alias("position"), "h1", "h2", "words")


def _pair(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: the node reached, its parent, the length of
    the conversation and the words of the last turn. ``turns`` as from
    ``numbered_turns``, positions without gaps."""
    salted = turns.select(
        "conv_id", "position", "words", F.floor((F.col("position") - 1) / CHUNK).alias("chunk"),
        F.xxhash64("position", "h1", "h2").alias("a"), F.xxhash64("h2", "position", "h1").alias("b"))
    parts = salted.groupBy("conv_id", "chunk").agg(
        F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    all_parts = Window.partitionBy("conv_id")
    before = all_parts.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"),
        F.sum("n").over(all_parts).alias("length"),
        *[F.coalesce(F.bit_xor(c).over(before), F.lit(0).cast("long")).alias(f"{c}0") for c in "ab"])
    upto = Window.partitionBy("conv_id", "chunk").orderBy("position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    here = {c: F.bit_xor(c).over(upto) for c in "ab"}
    rows = salted.select("*", here["a"].alias("ra"), here["b"].alias("rb")).join(
        carried, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk")))
    reached = {c: F.col(f"r{c}").bitwiseXOR(F.col(f"{c}0")) for c in "ab"}
    came_from = {c: reached[c].bitwiseXOR(F.col(c)) for c in "ab"}
    parent = F.when(F.col("position") == 1, F.expr(ROOT)).otherwise(_pair(*came_from.values()))
    return rows.select("conv_id", F.col("position").alias("depth"), "length", "words",
                       _pair(*reached.values()).alias("node"), parent.alias("parent"))


def tree_nodes(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the tree with their members, children and own values.

    ``conversations`` lists every conv_id, also those without turns. ``weight`` is the
    number of turns from the node on, over all members: the size of its branch, known
    without visiting it.
    """
    left = F.col("length") - F.col("depth") + 1
    below_root = paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.count_if(F.col("depth") < F.col("length")).alias("n_longer"),
        F.max("words").alias("words"), F.max("parent").alias("parent"), F.sum(left).alias("weight"))
    members = conversations.select("conv_id", F.lit(1).alias("member"), F.lit(0).alias("first")).distinct()
    turns = paths.select("conv_id", F.lit(0).alias("member"), (F.col("depth") == 1).cast("int").alias("first"))
    root = members.unionByName(turns).agg(
        F.min("conv_id").alias("conv_id"), F.sum("member").alias("n_convs"),
        F.sum("first").alias("n_longer"), F.count("*").alias("weight")).where("weight > 0").select(
        F.expr(ROOT).alias("node"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", "n_longer",
        F.lit(0).cast("long").alias("words"), F.lit(None).cast(NODE).alias("parent"), "weight")
    return below_root.unionByName(root)


def branch_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """(node, values): each node's ``values`` added up over its branch, itself included.

    ``nodes`` has node, depth, conv_id of a member, weight and n_longer (0 for a
    childless node). Whether a node lies below another is looked up on the path of its member.
    """
    above = paths.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"),
                         F.col("node").alias("_child"), F.col("parent").alias("_above"))
    totals = [f"{v}_total" for v in values]
    # Every table of a round is stored, so plans stay as small as those of the first.
    state = stored(nodes.select(
        "node", "depth", "conv_id", "weight", (F.col("n_longer") == 0).alias("leaf"),
        F.expr(ROOT).alias("part"), *values, *[F.lit(0).cast("long").alias(t) for t in totals]), "tree")
    columns, done = state.columns, []
    while True:
        # Nodes with half of a part below them form the path from its top to the centroid.
        tops = state.groupBy("part").agg(F.max("weight").alias("top"))
        centres = (state.join(checked_broadcast(tops, MAX_BROADCAST), "part")
                   .where(F.col("weight") * 2 >= F.col("top")).groupBy("part")
                   .agg(F.max("top").alias("top"),
                        F.min_by(F.struct("node", "depth", "weight"), "weight").alias("centre")))
        below = F.coalesce(F.col("_above") == F.col("centre.node"), F.lit(False))
        cut = stored(
            state.join(checked_broadcast(centres, MAX_BROADCAST), "part")
            .withColumn("_at", F.when(F.col("depth") > F.col("centre.depth"), F.col("centre.depth") + 1))
            .join(above, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_at") == F.col("_depth")),
                  "left")
            .select(*columns, (F.col("node") == F.col("centre.node")).alias("is_centre"),
                    below.alias("below"), (F.col("weight") * 2 >= F.col("top")).alias("on_path"),
                    F.col("centre.weight").alias("taken"), F.when(below, F.col("_child")).alias("child")),
            "tree_cut")
        sums = cut.where("below or is_centre").groupBy("part").agg(
            *[F.sum(v).alias(f"{v}_below") for v in values])
        # A childless node cut off alone has nothing but its own values to add.
        alone = F.col("below") & F.col("leaf") & (F.col("node") == F.col("child"))
        added = {t: F.col(t) + F.when(F.col("on_path"), F.col(f"{v}_below")).when(alone, F.col(v))
                 .otherwise(0) for v, t in zip(values, totals)}
        weight = F.col("weight") - F.when(F.col("on_path"), F.col("taken")).otherwise(0)
        changed = {**added, "weight": weight, "part": F.coalesce("child", "part")}
        after = stored(cut.join(checked_broadcast(sums, MAX_BROADCAST), "part").select(
            *[changed.get(c, F.col(c)).alias(c) for c in columns],
            (F.col("is_centre") | alone).alias("settled")), "tree")
        done.append(after.where("settled").select("node", *[F.col(t).alias(v)
                                                            for v, t in zip(values, totals)]))
        state = after.where(~F.col("settled")).select(*columns)
        if state.isEmpty():
            return reduce(DataFrame.unionByName, done)


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node: conv_id (its smallest member) and depth, which name it;
    parent_conv_id, n_convs, n_children, n_leaves, saved_words, and the key ``node``.

    ``turns`` come as from ``numbered_turns``, ``conversations`` lists every conv_id, also
    those without turns. ``saved_words`` are the words that need not be stored again
    below the node, as later members share them. Without conversations there is no node.
    """
    paths = stored(prefixes(turns), "paths")
    nodes = stored(tree_nodes(paths, conversations), "nodes")
    valued = nodes.withColumn("n_leaves", (F.col("n_longer") == 0).cast("long")) \
                  .withColumn("saved_words", (F.col("n_convs") - 1) * F.col("words"))
    totals = branch_totals(valued, paths, ["n_leaves", "saved_words"])
    parents = nodes.where("n_longer > 0").select(F.col("node").alias("parent"),
                                                 F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    return (nodes.join(totals, "node").join(children, "node", "left").join(parents, "parent", "left")
            .select("node", "conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_words"))


def last_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, node): where each conversation ends in the tree."""
    ends = prefixes(turns).where("depth = length").select("conv_id", "node", "depth")
    return (ends.unionByName(conversations.select("conv_id", F.expr(ROOT).alias("node"),
                                                  F.lit(0).cast("long").alias("depth")))
            .groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))


def members_digest(members: DataFrame) -> DataFrame:
    """(node, digest): SHA-256 of each node's member ids, ascending and comma-joined.

    Ids are joined into long pieces where they lie, dealt by ranges; one task then reads
    the pieces of a node one after another, so memory stays small for any number of them.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(3)]
            keys = list(zip(*columns[:2]))
            rows, start = [], 0
            for i in range(1, len(keys) + 1):
                if i == len(keys) or keys[i] != keys[start]:
                    ids = columns[2][start:i]
                    rows.append((*keys[start], ids[0], ",".join(map(str, ids))))
                    start = i
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["a", "b", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(key, digest):
            return pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]),
                                               pa.array([digest.hexdigest()])], ["a", "b", "digest"])
        now, digest = None, None
        for batch in batches:
            for a, b, ids in zip(*[batch.column(i).to_pylist() for i in (0, 1, 3)]):
                if (a, b) != now:
                    if now:
                        yield row(now, digest)
                    now, digest = (a, b), sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if now:
            yield row(now, digest)

    flat = members.select("node.a", "node.b", F.col("conv_id").cast("long").alias("conv_id"))
    joined = (flat.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
              .mapInArrow(pieces, "a long, b long, first long, ids string"))
    return (joined.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digests, "a long, b long, digest string")
            .select(_pair(F.col("a"), F.col("b")).alias("node"), "digest"))
