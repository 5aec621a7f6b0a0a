"""Near-duplicate documents by tensored minhash banding and exact verification.

Each document's set of five-word shingles is reduced to two small collections
of keys, A and B, each key a combination of a few minhashes.  The tables are
all pairs (A_i, B_j): m * m tables from 2 * m keys, so the minhash work is
about the square root of what separate tables would need.  Documents that
share a table key form candidate families; links inside a family are decided
on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.shingles import mix, text_sets
from sensorlake.sources.tables import read_table

KEYS_PER_SIDE = 14
HASHES_PER_KEY = 3
MIN_PERCENT = 75
# Shingles of one verification task: bounds its memory, not what is compared.
SHINGLES_PER_TASK = 2_000_000


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_percent: int = MIN_PERCENT,
    keys_per_side: int = KEYS_PER_SIDE,
    hashes_per_key: int = HASHES_PER_KEY,
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    Returns one row per distinct id: the id, ``n_shingles`` (set size),
    ``component_id`` (smallest id reachable over links) and ``kept`` (the
    document is that smallest one).  A pair at the threshold is found with
    probability 0.999 with the default keys, and more surely above it; every
    link reported holds on the full sets.

    * Null and empty texts, and texts of white space only, have no shingles
      and link with nothing; fewer than five words count as one shingle.
    * Rows that repeat an id are one document, represented by the row with the
      most shingles.  A null id is left out: it cannot be named in a group.
    * An empty table gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    sketches = _sketches(texts, keys_per_side, hashes_per_key).checkpoint()
    sizes = sketches.groupBy("id").agg(F.max(F.struct("n_shingles", "digest")).alias("set")).select("id", "set.*")
    copies = sizes.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"))

    families = connected_components(_candidates(sketches.join(copies.select(F.col("first").alias("id"), "digest"), ["id", "digest"])))
    links = _verified(texts, families, min_percent, shingles_per_task)
    groups = connected_components(links)

    first = (
        copies.join(groups, F.col("first") == F.col("node"), "left")
        .select("digest", F.coalesce("component", "first").alias("component"))
    )
    component = F.coalesce("component", "id")
    return sizes.join(first, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _sketches(texts: DataFrame, keys: int, hashes: int) -> DataFrame:
    """Set size, set digest and the keys of both sides for every row."""
    rng = np.random.default_rng(20_240_229)
    masks = rng.integers(0, 1 << 63, (2 * keys * hashes, 2), dtype=np.uint64)
    masks[:, 1] |= np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, rows, sides = [], [], [], []
            block: list[np.ndarray] = []

            def flush() -> None:
                if block:
                    sides.append(_side_keys(block, masks, keys, hashes))
                    block.clear()

            for row, values in enumerate(text_sets(batch.column("text"))):
                n.append(len(values))
                digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                if len(values):
                    rows.append(row)
                    block.append(values)
                    if sum(map(len, block[-64:])) > 100_000 or len(block) >= 256:
                        flush()
            flush()
            filled = np.zeros(len(n), np.int64)
            filled[rows] = 2 * keys
            flat = np.concatenate(sides) if sides else np.zeros((0, 2 * keys), np.int64)
            offsets = np.concatenate([[0], np.cumsum(filled)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, flat.ravel())],
                ["id", "n_shingles", "digest", "keys"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, n_shingles long, digest binary, keys array<long>")


def _side_keys(sets: list[np.ndarray], masks: np.ndarray, keys: int, hashes: int) -> np.ndarray:
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.zeros((2 * keys, len(sets)), np.uint64)
    for k, (mask, factor) in enumerate(masks):
        slot = k // hashes
        out[slot] = mix(out[slot] + np.minimum.reduceat((values ^ mask) * factor, starts) + np.uint64(slot))
    return out.T.astype(np.int64)


def _candidates(sketches: DataFrame) -> DataFrame:
    """Links from each document to the first one of every table key that it shares.

    Only keys that two documents share on a side can take part in a shared
    pair, so the pairs are formed from those alone.
    """
    half = F.size("keys") / 2
    single = sketches.select("id", F.posexplode("keys").alias("slot", "key"), (F.col("slot") < half).alias("side_a"))
    shared = single.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    sides = single.join(shared, "key").groupBy("id").agg(
        F.collect_list(F.when(F.col("side_a"), F.col("key"))).alias("a"),
        F.collect_list(F.when(~F.col("side_a"), F.col("key"))).alias("b"),
    )
    tables = (
        sides.select("id", F.explode("a").alias("a"), "b")
        .select("id", "a", F.explode("b").alias("b"))
        .select("id", F.xxhash64("a", "b").alias("table_key"))
    )
    first = tables.groupBy("table_key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return tables.join(first, "table_key").where("id != first").select("id", "first").distinct()


def _verified(texts: DataFrame, families: DataFrame, min_percent: int, shingles_per_task: int) -> DataFrame:
    """Links that hold on the full sets, at most one per document and task.

    A large family is dealt over several tasks.  Its first block goes to all
    of them, which ties together what each task finds; documents still outside
    the family's largest group are then compared with every block.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    roots = families.select(F.col("component").alias("node"), "component").distinct()
    members = texts.join(families.union(roots).toDF("id", "family"), "id")
    return _linked(members, id_type, min_percent, shingles_per_task)


def _linked(members: DataFrame, id_type: str, min_percent: int, shingles_per_task: int) -> DataFrame:
    weights = F.greatest(F.length("text") / 6, F.lit(1))
    members = members.checkpoint()
    blocks = members.groupBy("family").agg(F.ceil(F.sum(weights) / shingles_per_task).cast("int").alias("n_blocks"))
    dealt = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
    last = F.greatest(F.col("n_blocks") - 1, F.lit(1))
    tasks = F.when(F.col("block") == 0, F.sequence(F.lit(1), last)).otherwise(F.array("block"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = list(text_sets(table.column("text")))
        root = set_components(sets, min_percent)
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    schema = f"a {id_type}, b {id_type}"
    once = dealt.withColumn("task", F.explode(tasks)).groupBy("family", "task").applyInArrow(compare, schema).checkpoint()
    large = dealt.where("n_blocks > 2")
    if large.isEmpty():
        return once

    groups = connected_components(once)
    labelled = large.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    largest = (
        labelled.groupBy("family", "component").agg(F.count("*").alias("n"))
        .groupBy("family").agg(F.max(F.struct("n", "component")).alias("top"))
        .select("family", F.col("top.component").alias("top"))
    )
    outside = F.col("component") != F.col("top")
    again = labelled.join(largest, "family").withColumn(
        "task", F.explode(F.when(outside, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(F.array("block")))
    )
    return once.union(again.groupBy("family", "task").applyInArrow(compare, schema))


def set_components(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """First index of each set's group, linking sets with Jaccard >= ``min_percent`` / 100.

    Walks the links breadth first against an index of the sets not yet reached,
    so a large group of near copies costs about one comparison each.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    root = np.full(n, -1, np.int64)
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True) if n else (None, np.zeros(0, np.int64))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owners = np.repeat(np.arange(n), sizes)
    by_token = np.argsort(tokens, kind="stable")
    owners, sorted_tokens = owners[by_token], tokens[by_token]
    n_tokens = int(tokens.max()) + 1 if len(tokens) else 0
    bounds = np.concatenate([[0], np.cumsum(np.bincount(sorted_tokens, minlength=n_tokens))])
    indexed = left = n
    for seed in range(n):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        left -= 1
        queue = [seed]
        while queue and left:
            if left < indexed / 2:
                keep = root[owners] < 0
                owners, sorted_tokens = owners[keep], sorted_tokens[keep]
                bounds = np.concatenate([[0], np.cumsum(np.bincount(sorted_tokens, minlength=n_tokens))])
                indexed = left
            x = queue.pop()
            mine = tokens[starts[x] : starts[x + 1]]
            begin, count = bounds[mine], bounds[mine + 1] - bounds[mine]
            where = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owners[where], minlength=n)
            near = (root < 0) & (common > 0) & (100 * common >= min_percent * (sizes[x] + sizes - common))
            found = np.flatnonzero(near)
            root[found] = seed
            left -= len(found)
            queue.extend(found.tolist())
    return root


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
