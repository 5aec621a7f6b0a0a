"""Texts rearranged for fill-in-the-middle training, cut between lines.

A rolling hash cuts every text into chunks where its own bytes say so.  What a
chunk adds to a text - the characters up to each of its line ends, and its
length - is worked out once and kept under the chunk's content, so copies and
shared passages are only looked up.  Adding up the counts of a text's chunks
finds the chunk that holds a line end, and the chunk says where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.shingles import mix, row_blocks, text_bytes
from sensorlake.sources.tables import read_table

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
# Chunks average 2 to this power bytes.
CHUNK_BITS = 11
# A task forgets its chunks when they add up to so many bytes.
CACHE_BYTES = 32 << 20

_WINDOW = 16
_GEAR = (mix(np.arange(256, dtype=np.uint64) + np.uint64(13)) >> np.uint64(32)).astype(np.uint32)


def chunk_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """End byte of every chunk of the rows beginning at ``starts``; each row's end is one.

    The hash of a byte covers the 16 bytes that end there; no chunk ends closer
    to a row's start, where the hash would depend on the row before.
    """
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8):
        gear[shift:] += gear[:-shift] << np.uint32(shift)
    found = np.flatnonzero(gear >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    row = np.searchsorted(starts, found, "left") - 1
    return np.union1d(found[found - starts[row] >= _WINDOW], starts[1:][np.diff(starts) > 0])


class LineCounts:
    """Line ends and characters of chunks, remembered by content."""

    def __init__(self, cache_bytes: int = CACHE_BYTES):
        self.cache_bytes, self.held = cache_bytes, 0
        self.known: dict[bytes, tuple[np.ndarray, int]] = {}

    def of(self, chunk: bytes) -> tuple[np.ndarray, int]:
        """Characters up to and with each line end of the chunk, and its characters in all."""
        found = self.known.get(chunk)
        if found is None:
            data = np.frombuffer(chunk, np.uint8)
            # A character may span two chunks: its first byte counts.
            characters = np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)
            found = characters[data == 10], int(characters[-1])
            if self.held + len(chunk) > self.cache_bytes:
                self.known.clear()
                self.held = 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found


def line_cuts(texts: pa.Array, draws: np.ndarray, counts: LineCounts) -> np.ndarray:
    """Per text: its lines, and the characters before the first and the second cut.

    ``draws`` holds two numbers per text; each, modulo lines + 1, is the number of lines before a cut.
    """
    data, starts = text_bytes(texts)
    out = np.zeros((len(texts), 3), np.int64)
    for a, b in row_blocks(starts):
        part, rows = data[starts[a] : starts[b]].tobytes(), starts[a : b + 1] - starts[a]
        ends = chunk_ends(np.frombuffer(part, np.uint8), rows)
        first = np.searchsorted(ends, rows, "right")
        for k in np.flatnonzero(np.diff(rows)):
            edges = [rows[k], *ends[first[k] : first[k + 1]]]
            chunks = [counts.of(part[i:j]) for i, j in zip(edges, edges[1:])]
            lines = np.cumsum([0] + [len(c[0]) for c in chunks])
            characters = np.cumsum([0] + [c[1] for c in chunks])
            n = int(lines[-1]) + (part[rows[k + 1] - 1] != 10)
            cuts = []
            for before in sorted(int(d) % (n + 1) for d in draws[a + k]):
                if before == 0 or before == n:
                    cuts.append(characters[-1] if before else 0)
                    continue
                at = np.searchsorted(lines, before) - 1
                cuts.append(characters[at] + chunks[at][0][before - lines[at] - 1])
            out[a + k] = n, *cuts
    return out


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Each text with its middle moved to the end.

    Returns the id, ``n`` (lines, each with its line end), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.  Two cuts between lines
    leave a prefix, a middle and a suffix; any of them may be empty.  Form
    ``psm`` is prefix, suffix, middle, each behind its mark, and ``spm`` starts
    with the suffix.  ``plain`` leaves the text as it is: all but about
    ``percent`` of the texts, empty and null ones (null counts as empty), and
    those that hold a mark themselves; their lengths are null.

    All choices follow from ``seed`` and the id, so they do not depend on
    partitioning.  Every row gives one row; rows that repeat an id are cut at
    the same draws.  A null id counts as empty text.
    """
    for mark in marks:
        if not mark or mark[0] in mark[1:] or any(mark[0] in m[1:] or (m is not mark and m.startswith(mark)) for m in marks):
            raise ValueError("no mark may start another one, nor may its first character stand inside one")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]

    @F.arrow_udf("struct<n: long, first: long, second: long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        counts = LineCounts()
        for texts, *numbers in batches:
            found = line_cuts(texts, np.stack([x.to_numpy(zero_copy_only=False) for x in numbers], axis=1), counts)
            yield pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["n", "first", "second"])

    text, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *(d.alias(f"h{k + 1}") for k, d in enumerate(draws)))
    rows = rows.withColumn("cut", cut("text", "h1", "h2"))
    plain = (text == "") | (F.col("h3") % 100 >= percent)
    for mark in marks:
        plain = plain | F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix, middle, suffix = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first), F.substring(text, second + 1, F.length(text))
    p, s, m = (F.lit(x) for x in marks)
    output = F.when(F.col("form") == "plain", text).when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle)).otherwise(F.concat(s, suffix, p, prefix, m, middle))
    cut_up = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        F.col("id").alias(id_col),
        F.col("cut.n").alias("n"),
        "form",
        F.when(cut_up, first).alias("prefix_chars"),
        F.when(cut_up, second - first).alias("middle_chars"),
        output.alias("output"),
    )


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks), -1)
    prefix, suffix = (F.when(form == "psm", parts[i]).otherwise(parts[3 - i]) for i in (1, 2))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cuts, with checksums of the rearranged text and of the text rebuilt from it."""
    done = fill_in_middle(read_table(spark, tables_dir, "documents"))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    rebuilt = original_text(F.col("output"), F.col("form"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha(F.col("output")).alias("output_sha256"), sha(rebuilt).alias("restored_sha256"))
