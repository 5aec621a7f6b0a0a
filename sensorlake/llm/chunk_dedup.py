"""Repeated passages removed by content-defined chunks.

A gear rolling hash cuts texts where their own bytes say so, so an insertion
moves only the cuts next to it and equal passages give equal chunks wherever
they stand.  Of equal chunks the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.shingles import mix, powers, row_blocks, text_bytes
from sensorlake.sources.tables import read_table

# A cut is a byte whose hash tops those of so many bytes on either side: chunks average twice that.
CUT_REACH = 16
# Shorter runs of repeated chunks are phrases that texts share by chance; they stay.
MIN_REPEAT = 100

_U = np.uint64
_GEAR = (mix(np.arange(256, dtype=np.uint64) + _U(5)) >> _U(32)).astype(np.uint32)
_BYTES = [mix(np.arange(256, dtype=np.uint64) + _U(seed)) for seed in (1001, 2002)]
_BASES = [_U(0xC2B2AE3D27D4EB4F), _U(0x165667B19E3779F9)]


def chunk_cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """End byte of every chunk; the end of each non-empty row is one.

    The gear hash of a byte adds up the 8 bytes that end there, each shifted by
    its distance; sums over 1, 2, 4 bytes double into the whole window.  Local
    maxima leave few long chunks, so that even short passages hold whole ones.
    """
    gear = _GEAR[data]
    for shift in (1, 2, 4):
        gear[shift:] += gear[:-shift] << np.uint32(shift)
    # No cut so close to a row's start: its hash and its neighbours would belong to the row before.
    early = (starts[:-1, None] + np.arange(CUT_REACH)).ravel()
    gear[early[early < len(gear)]] = 0
    highest = np.append(gear, np.uint32(0))  # of the CUT_REACH bytes from each on
    for step in (1, 2, 4, 8):
        highest[:-step] = np.maximum(highest[:-step], highest[step:])
    inner = gear[CUT_REACH:]
    cuts = np.flatnonzero((inner > highest[: len(inner)]) & (inner >= highest[CUT_REACH + 1 :])) + CUT_REACH + 1
    # A cut inside a character moves to the character's end.
    for _ in range(3):
        cuts = cuts + (data[np.minimum(cuts, len(data) - 1)] & 0xC0 == 0x80) * (cuts < len(data))
    return np.union1d(cuts, starts[1:][np.diff(starts) > 0])


def _chunk_rows(texts: pa.Array) -> Iterator[tuple]:
    data, starts = text_bytes(texts)
    for a, b in row_blocks(starts):
        part, rows = data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]
        ends = chunk_cuts(part, rows)
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
        digests = []
        for values, base in zip(_BYTES, _BASES):
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * powers(base, len(part)), out=total[1:])
            inverse = powers(_U(pow(int(base), -1, 1 << 64)), len(part) + 1)
            digests.append(mix((total[ends] - total[begins]) * inverse[begins] + (ends - begins).astype(np.uint64)).view(np.int64))
        # 96 bits tell the chunks of any corpus apart; more would only travel.
        digests[1] = digests[1].astype(np.int32)
        row = np.searchsorted(rows, begins, "right") - 1
        yield a + row, begins - rows[row], ends - begins, digests


def _runs(chunks: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Begin, end and number of chunks of every gapless run of (begin, length)."""
    runs: list[list[int]] = []
    for begin, length in chunks:
        if runs and runs[-1][1] == begin:
            runs[-1][1] += length
            runs[-1][2] += 1
        else:
            runs.append([begin, begin + length, 1])
    return runs


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's text without the chunks that occurred before.

    Returns the id, ``text`` (what is left), ``n_chunks``, ``n_removed`` and
    ``removed_bytes``.  The copy in the smallest id, and there the first, stays.
    Chunks average about 33 bytes, so a repeated passage loses all but a piece
    of about that size at each end.  Repeats of less than ``MIN_REPEAT`` bytes
    stay.

    Null and empty texts have no chunks and give an empty text.  Rows that
    repeat an id with the same text are one; with different texts, each is a
    row of its own.  Null ids count as smaller than all others.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    keyed = texts.withColumn("row", F.xxhash64("id", "text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, begin, _, (a, b) in _chunk_rows(batch.column("text")):
                keys = [batch.column(c).take(pa.array(row)) for c in ("id", "row")]
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(c) for c in (begin.astype(np.int32), a, b))], ["id", "row", "begin", "a", "b"])

    chunks = keyed.mapInArrow(cut, f"id {id_type}, row long, begin int, a long, b int")
    first = chunks.groupBy("a", "b").agg(F.min(F.struct("id", "row", "begin")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Rows are told apart without their ids, so that these need not travel again.
    first = first.select("a", "b", F.struct("first.row", "first.begin").alias("first"))
    later = chunks.join(first, ["a", "b"]).where(F.struct("row", "begin") != F.col("first"))
    removed = later.groupBy("row").agg(F.collect_set("begin").alias("cuts"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Chunks are cut again here: their lengths need not travel.
            parts = [part[:3] for part in _chunk_rows(batch.column("text"))]
            row, begins, lengths = (np.concatenate(c).astype(np.int64) for c in zip(*parts)) if parts else np.zeros((3, 0), np.int64)
            n_chunks = np.bincount(row, minlength=len(batch))
            at_row = np.cumsum(n_chunks) - n_chunks
            out, gone = [], []
            for k, (text, cuts) in enumerate(zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist())):
                data, at, left = text.encode(), 0, []
                cuts = np.sort(np.array(cuts or [], np.int64))
                mine = at_row[k] + np.searchsorted(begins[at_row[k] : at_row[k] + n_chunks[k]], cuts)
                runs = [r for r in _runs(zip(cuts.tolist(), lengths[mine].tolist())) if r[1] - r[0] >= MIN_REPEAT]
                for begin, end, _ in runs:
                    left.append(data[at:begin])
                    at = end
                out.append(b"".join([*left, data[at:]]).decode())
                gone.append((sum(n for *_, n in runs), sum(end - begin for begin, end, _ in runs)))
            counts = np.array(gone, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(out, pa.string()), *(pa.array(c) for c in (n_chunks, counts[:, 0], counts[:, 1]))],
                ["id", "row", "text", "n_chunks", "n_removed", "removed_bytes"],
            )

    schema = f"id {id_type}, row long, text string, n_chunks long, n_removed long, removed_bytes long"
    kept = keyed.join(removed, "row", "left").select("id", "row", "text", "cuts").mapInArrow(keep, schema)
    repeated = texts.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    once = kept.join(repeated, kept["id"].eqNullSafe(repeated["id"]), "left_anti")
    again = kept.join(repeated, kept["id"].eqNullSafe(repeated["id"]), "left_semi").dropDuplicates(["row"])
    return once.union(again).drop("row").withColumnRenamed("id", id_col)


def repeated_chunks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated chunks."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents"))
