"""The prefix tree of a set of conversations, with what sharing its prefixes saves.

Conversations that begin alike share a path from the root.  The tree is built
by halves: sequences are cut at half their depth, the upper and the lower halves
are named by themselves, all at once, and the name of the cut prefix then goes
in front of what hangs below it.  Totals take the same way back: those of
the lower halves are grafted onto the paths above them.  The number of steps is
the logarithm of the longest conversation, and no step needs a whole
conversation, or all members of a node, in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Ids that are joined into one text before a node's ids are hashed in order.
IDS_PER_ROW = 256


def number_rows(rows: DataFrame, id_col: str, order_cols: list[str], place_col: str = "place") -> DataFrame:
    """Append each row's place, from 1, among the rows of its id, by ``order_cols`` (nulls first).

    Rows are sorted over all tasks, so one id may have any share of them.
    Only the ids at the edges of tasks, one per task, pass through the driver.
    Rows without an id are left out.
    """
    spark, names = rows.sparkSession, rows.columns
    ordered = rows.where(F.col(id_col).isNotNull()).repartitionByRange(id_col, *order_cols).sortWithinPartitions(id_col, *order_cols)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column(id_col)
            new = np.ones(len(ids), bool)
            new[1:] = pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
            new[0] = ids[0].as_py() != before
            at = np.arange(len(ids))
            start = np.maximum.accumulate(np.where(new, at, -seen))
            place = at - start + 1
            before, seen = ids[-1].as_py(), int(place[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place), pa.array(np.full(len(ids), part))], [*names, place_col, "_part"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = ordered.mapInArrow(count, f"{schema}, `{place_col}` long, _part long").checkpoint()
    edges = placed.groupBy("_part").agg(F.min(id_col), F.max(F.struct(id_col, place_col))).orderBy("_part").collect()
    carried, running, n = [], None, 0
    for part, first, (last, places) in edges:
        if first == running:
            carried.append((part, first, n))
        running, n = last, places + (n if last == running else 0)
    if not carried:
        return placed.drop("_part")
    above = spark.createDataFrame(carried, f"_part long, `{id_col}` {rows.schema[id_col].dataType.simpleString()}, _above long")
    return placed.join(F.broadcast(above), ["_part", id_col], "left").select(*names, (F.col(place_col) + F.coalesce("_above", F.lit(0))).alias(place_col))


def _kept(rows: DataFrame) -> DataFrame:
    """Written to the checkpoint folder, in no more partitions than a shuffle has."""
    return rows.coalesce(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))).checkpoint()


def _half(height: int):
    """For steps of a path counted from 0 in ``step``: the pair of halves, and the place in it."""
    return F.floor(F.col("step") / (2 * height)).alias("pair"), F.col("step") % (2 * height)


def _name_prefixes(turns: DataFrame, longest: int) -> DataFrame:
    """Each turn's name made one for all turns up to it (columns conv, step, name, ...)."""
    height = 1
    while height < longest:
        pair, at = _half(height)
        cut = turns.where(at == height - 1).select("conv", pair, F.col("name").alias("cut"))
        lower = turns.where(at >= height).withColumn("pair", pair).join(cut, ["conv", "pair"])
        named = lower.withColumn("name", F.unhex(F.md5(F.concat("cut", "name")))).select(*turns.columns)
        turns = _kept(turns.where(at < height).union(named))
        height *= 2
    return turns


def _graft_totals(paths: DataFrame, longest: int, totals: list[str]) -> DataFrame:
    """Each of ``totals`` summed over the step and all later ones of its conversation, whose last step is ``length``."""
    height = 1
    while height < longest:
        pair, at = _half(height)
        below = paths.where(at == height).select("conv", pair, *(F.col(c).alias(f"{c}_below") for c in totals))
        # Halves without anything below them stay as they are.
        above = (at < height) & (F.col("step") - at + height <= F.col("length"))
        upper = paths.where(above).withColumn("pair", pair).join(below, ["conv", "pair"])
        for c in totals:
            upper = upper.withColumn(c, F.col(c) + F.col(f"{c}_below"))
        paths = _kept(paths.where(~above).union(upper.select(*paths.columns)))
        height *= 2
    return paths


def _hash_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of each node (conv_id, depth), in ascending order.

    Ids are joined in sorted runs first, over all tasks; the hash itself, which
    only works in order, then reads a 256th of the rows, run by run.
    """
    keys = ["conv_id", "depth"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, depth, conv = (c.to_numpy() for c in batch.columns)
            edge = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(depth, prepend=-1) != 0) | (np.arange(len(node)) % IDS_PER_ROW == 0))
            if len(edge):
                text = [",".join(map(str, conv[a:b].tolist())) for a, b in zip(edge, [*edge[1:], len(conv)])]
                yield pa.RecordBatch.from_arrays([pa.array(c[edge]) for c in (node, depth, conv)] + [pa.array(text)], [*keys, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*keys, "ids"))):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*keys, "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], [*keys, "ends_sha256"])

    runs = ends.repartitionByRange(*keys, "conv").sortWithinPartitions(*keys, "conv").mapInArrow(join, "conv_id long, depth long, first long, ids string")
    return runs.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one (the root) included.

    A node is named by ``conv_id``, the smallest id that begins so, and
    ``depth``, its number of turns.  Returns with it ``parent_conv_id`` (null at
    the root), ``n_convs`` that begin so, ``n_children``, ``n_leaves`` (childless
    nodes in its subtree, itself included), ``saved_tokens`` (words that need not
    be processed again in its subtree: those of each node's last turn, for all
    its conversations but one) and ``ends_sha256``, the hash of the ids that end here.

    Turns are ordered by ``turn_col``, null first; ties by role, the first 32
    characters and then a checksum of the text.  Null roles and texts count as
    empty; repeated rows are turns of their own.  Ids are integers; rows without
    one are left out.  ``conversations`` may name more ids in its ``id_col``:
    those without turns end at the root.  Without any id there is no node.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    slim = turns.select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), F.substring(text, 1, 32).alias("head"),
        content.alias("name"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    placed = number_rows(slim, "conv", ["turn", "role", "head", "name"]).select("conv", (F.col("place") - 1).alias("step"), "name", "words")
    longest = placed.agg(F.max("step")).first()[0]
    named = _name_prefixes(placed, 0 if longest is None else longest + 1)
    ids = named.where("step = 0").select("conv")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(id_col).cast("long").alias("conv")).where("conv IS NOT NULL")).distinct()
    # From here on steps are depths: the root is step 0 of every conversation.
    paths = named.withColumn("step", F.col("step") + 1).union(ids.select("conv", F.lit(0).cast("long"), F.lit(b""), F.lit(0).cast("long")))
    length = paths.groupBy("conv").agg(F.max("step").alias("length"))
    paths = _kept(paths.join(length, "conv").withColumn("ends", (F.col("step") == F.col("length")).cast("long")))

    nodes = paths.groupBy("step", "name").agg(F.min("conv").alias("top"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends"))
    own = F.col("conv") == F.col("top")
    paths = _kept(
        paths.join(nodes, ["step", "name"]).select(
            "conv", "step", "length", "top", "ends",
            F.when(own, (F.col("n_convs") - 1) * F.col("words")).otherwise(0).alias("saved"),
            (own & (F.col("n_ends") == F.col("n_convs"))).cast("long").alias("leaves"),
        )
    )
    # A node's smallest conversation passes its parent one step earlier.
    child = paths.where((F.col("conv") == F.col("top")) & (F.col("step") > 0)).select("conv", (F.col("step") - 1).alias("step"))
    links = paths.select("conv", "step", "top").join(child, ["conv", "step"]).select("conv", "step", "top")
    grafted = _graft_totals(paths, 1 if longest is None else longest + 2, ["saved", "leaves"])

    nothing, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    parts = grafted.select(F.col("top").alias("conv_id"), F.col("step").alias("depth"), none.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"), nothing.alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    parts = parts.union(links.select("top", "step", none, nothing, F.lit(1).cast("long"), nothing, nothing))
    parts = parts.union(links.select("conv", F.col("step") + 1, "top", nothing, nothing, nothing, nothing))
    sums = parts.groupBy("conv_id", "depth").agg(F.max("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in parts.columns[3:]))
    hashes = _hash_members(paths.where("ends = 1").select(F.col("top").alias("conv_id"), F.col("step").alias("depth"), "conv"))
    return sums.join(hashes, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
