"""Near-duplicate embeddings by lattice hashing and exact cosines.

Each table projects unit vectors to eight dimensions and files them under the
nearest points of the E8 lattice: their own cell and the cells next to it.
Vectors that share a cell in any table are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.shingles import mix
from sensorlake.sources.tables import read_table

MIN_COSINE = 0.98
TABLES = 4
CELLS_PER_TABLE = 4
# Lattice spacing relative to the length a projected unit vector has on average.
SPACING = 0.4
# Vectors compared in one task: bounds its memory, not what is compared.
VECTORS_PER_TASK = 4096


def _minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a cell to its neighbours."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.concatenate([whole, signs[signs.prod(axis=1) > 0] / 2])


_STEPS = _minimal_vectors()


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row of ``x`` (rows, 8)."""
    best = []
    for shift in (0.0, 0.5):
        rounded = np.round(x - shift)
        gap = x - shift - rounded
        odd = rounded.sum(axis=1) % 2 != 0
        worst = np.abs(gap).argmax(axis=1)
        flip = np.where(gap[np.arange(len(x)), worst] >= 0, 1.0, -1.0)
        rounded[odd, worst[odd]] += flip[odd]
        best.append(rounded + shift)
    closer = ((x - best[0]) ** 2).sum(axis=1) <= ((x - best[1]) ** 2).sum(axis=1)
    return np.where(closer[:, None], best[0], best[1])


def cell_keys(unit: np.ndarray, tables: int = TABLES, cells: int = CELLS_PER_TABLE, spacing: float = SPACING) -> np.ndarray:
    """Keys of the own cell and the nearest neighbouring cells in every table (rows, tables * cells)."""
    size = unit.shape[1]
    rng = np.random.default_rng(size)
    keys = []
    for table in range(tables):
        projection = rng.normal(size=(size, 8)) / (spacing * np.sqrt(8))
        x = unit @ projection
        own = nearest_lattice_points(x)
        near = np.argsort(-((x - own) @ _STEPS.T), axis=1, kind="stable")[:, : cells - 1]
        points = np.concatenate([own[:, None], own[:, None] + _STEPS[near]], axis=1)
        key = np.full(points.shape[:2], np.uint64(table + 1))
        for part in range(8):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + np.round(2 * points[:, :, part]).astype(np.int64).astype(np.uint64))
        keys.append(key)
    return np.concatenate(keys, axis=1).astype(np.int64)


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    vectors_per_task: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Link vectors of the same label whose cosine (double precision) is ``min_cosine`` or more.

    Returns one row per distinct id: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (the
    vector is that one).  No link is below the threshold.

    Null labels, and vectors that are null, empty, zero or hold a null or
    non-finite component, link with nothing; vectors of different length never
    link.  Rows that repeat an id count once, with their greatest label and
    vector; a null id is left out.  An empty table gives an empty result.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where("id IS NOT NULL")
    rows = rows.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    # Equal vectors are one, with a weight.
    same = usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("weight")).checkpoint()

    id_type = rows.schema["id"].dataType.simpleString()

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            keys: list = [None] * len(vectors)
            for size in {len(v) for v in vectors}:
                places = [k for k, v in enumerate(vectors) if len(v) == size]
                for k, row in zip(places, cell_keys(_unit(np.array([vectors[k] for k in places])))):
                    keys[k] = row
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(keys, pa.list_(pa.int64()))], [*kept, "keys"]
            )

    kept = ["label", "first", "weight", "vector"]
    label_type = rows.schema["label"].dataType.simpleString()
    filed = same.select(*kept).mapInArrow(file, f"label {label_type}, first {id_type}, weight long, vector array<double>, keys array<long>")
    cells = filed.withColumn("cell", F.explode("keys"))
    sizes = cells.groupBy("label", "cell").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / vectors_per_task).cast("int"))
    block = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    tasks = cells.join(sizes, ["label", "cell"]).withColumn("block", block).select(*kept, "keys", "cell", "block", F.inline(pairs))

    def compare(table: pa.Table) -> pa.Table:
        ids, weight = table.column("first").to_numpy(), table.column("weight").to_numpy()
        unit = _unit(np.array(table.column("vector").to_pylist()))
        keys = np.array(table.column("keys").to_pylist())
        block, cell = table.column("block").to_numpy(), table.column("cell")[0].as_py()
        crossing = table.column("i")[0].as_py() != table.column("j")[0].as_py()
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(ids), 512):
            close = unit[start : start + 512] @ unit.T >= min_cosine
            if crossing:
                close &= block[start : start + 512, None] != block
            a, b = np.nonzero(close)
            a, b = a[a + start != b] + start, b[a + start != b]
            # A pair counts in one of the cells that it shares: the smallest.
            for k in range(0, len(a), 20_000):
                x, y = a[k : k + 20_000], b[k : k + 20_000]
                shared = (keys[x][:, :, None] == keys[y][:, None, :]).any(axis=2)
                here = np.where(shared, keys[x], np.iinfo(np.int64).max).min(axis=1) == cell
                links += np.bincount(x[here], weight[y[here]], len(ids)).astype(np.int64)
            root = _join(root, a, b)
        return pa.table({"id": ids, "links": links, "root": ids[root]})

    compared = tasks.groupBy("label", "cell", "i", "j").applyInArrow(compare, f"id {id_type}, links long, root {id_type}")
    compared = compared.where("links > 0 OR id != root").checkpoint()
    groups = connected_components(compared.select("id", "root"))
    linked = same.join(compared.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left").join(
        groups, F.col("first") == F.col("node"), "left"
    )
    per_vector = usable.join(
        linked.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "first").alias("component")),
        ["label", "vector"],
    ).select("id", "links", "component")
    component = F.coalesce("component", "id")
    return rows.select("id").join(per_vector, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge groups over the links a-b; groups are named by their first member."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(root))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        root = parent[root]
    return root


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
