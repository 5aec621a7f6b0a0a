"""Exact removal of long repeated byte strings, by longest previous factors within anchored groups.

Every string of ``length`` bytes holds an anchor: the short string in it with
the smallest hash.  Equal long strings have equal anchors at equal places, so
only strings around the same anchor are compared.  There the start positions
are put in suffix order.  The nearest ones before and after a position in that
order that stand earlier in the corpus hold its longest previous factor: how
much of what follows occurred before.  The same the other way round tells how
much occurs again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.shingles import mix, powers, row_blocks, text_bytes
from sensorlake.sources.tables import read_table

LENGTH = 200
ANCHOR_BYTES = 32
# Strings around one anchor that are sorted at once; more are split by their distance from it.
CONTEXTS_AT_ONCE = 2000

_U = np.uint64
_VALUES = mix(np.arange(256, dtype=np.uint64) + _U(31337))
_BASE = _U(0xE7037ED1A0B428DB)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_PLACE_BITS = 24


def anchored_runs(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of start positions whose strings share an anchor: row, first start, last start, anchor place, anchor hash, hash of all their bytes."""
    span, step = length - ANCHOR_BYTES + 1, (1 << _PLACE_BITS) // 2
    found = []
    for at in range(0, max(len(data) - length + 1, 0), step):
        part = data[at : at + step + length - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * powers(_BASE, len(part)), out=total[1:])
        inverse = powers(_INVERSE, len(part) + 1)
        anchors = mix((total[ANCHOR_BYTES:] - total[:-ANCHOR_BYTES]) * inverse[: len(part) - ANCHOR_BYTES + 1])
        low = _U((1 << _PLACE_BITS) - 1)
        least, size = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64), 1
        while 2 * size <= span:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[: len(part) - length + 1], least[span - size :])
        row = np.searchsorted(starts, np.arange(at, at + len(least)), "right") - 1
        inside = np.flatnonzero(np.arange(at, at + len(least)) + length <= starts[row + 1])
        if not len(inside):
            continue
        place, row = (least[inside] & low).astype(np.int64), row[inside]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(row) != 0)]))
        last = np.concatenate([first[1:], [len(inside)]]) - 1
        lo, hi, place = inside[first], inside[last], place[first]
        content = mix((total[hi + length] - total[lo]) * inverse[lo] + (hi - lo).astype(np.uint64))
        found.append((row[first], lo + at, hi + at, place + at, anchors[place].view(np.int64), content.view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else tuple(np.zeros(0, np.int64) for _ in range(6))


def suffix_order(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``strings`` in byte order, and the bytes that each has in common with the next one."""
    order = np.ascontiguousarray(strings).view(f"V{strings.shape[1]}").ravel().argsort(kind="stable")
    common = np.full(max(len(order) - 1, 0), strings.shape[1], np.int32)
    for at in range(0, len(common), 1 << 15):
        some = strings[order[at : at + (1 << 15) + 1]]
        differ = some[1:] != some[:-1]
        common[at : at + len(differ)][differ.any(axis=1)] = differ.argmax(axis=1)[differ.any(axis=1)]
    return order, common


def longest_previous_factors(order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each position, the longest beginning that it shares with an earlier position.

    ``order`` lists the positions in suffix order and ``common`` what neighbours
    share.  All positions look for their previous and next smaller position at
    once: they skip blocks of halving size in which every position is later.
    """
    longest = np.zeros(len(order), np.int32)
    for way in (1, -1):
        place, shared = order[::way].astype(np.int32), np.concatenate([[0], common[::way]]).astype(np.int32)[: len(order)]
        # Smallest position, and what all neighbours share, in the 1, 2, 4 ... places up to each one.
        blocks = [(place, shared)]
        while 2 << (len(blocks) - 1) <= len(place):
            step = 1 << (len(blocks) - 1)
            blocks.append(tuple(np.concatenate([b[:step], np.minimum(b[step:], b[:-step])]) for b in blocks[-1]))
        at, length = np.arange(len(place)) - 1, shared.copy()
        for k in reversed(range(len(blocks))):
            least, least_shared = blocks[k]
            skip = np.flatnonzero((at >= (1 << k) - 1) & (least[at] > place))
            length[skip] = np.minimum(length[skip], least_shared[at[skip]])
            at[skip] -= 1 << k
        found = (at >= 0) & (place[at] < place)
        longest[place[found]] = np.maximum(longest[place[found]], length[found])
    return longest


def remove_repeated_substrings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    keep_first: bool = False,
    contexts_at_once: int = CONTEXTS_AT_ONCE,
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes starting at two or more places.

    With ``keep_first`` a string's first copy stays: only bytes go that lie in a
    string which also starts earlier, in a text with a smaller id or further up
    in the same one.

    Texts are UTF-8 bytes and matches never cross texts; overlapping matches
    count, and strings are judged on the input.  Returns the id, ``kept``
    (binary: what is left), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    runs), and ``row``, which is equal for rows equal in id and text: these
    count as one text, and each of them is returned.

    Null texts are empty, and texts shorter than ``length`` stay whole.  An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    id_type = texts.schema["id"].dataType.simpleString()
    # Ids travel with the runs only where the order of texts matters.
    by_id = ["id"] if keep_first else []

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            data, starts = text_bytes(batch.column("text"))
            for a, b in row_blocks(starts):
                row, lo, hi, place, anchor, content = anchored_runs(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], length)
                offset = (starts[a:b] - starts[a])[row]
                ids = [batch.column("id").take(pa.array(a + row))] if keep_first else []
                columns = (rows[a + row], (lo - offset).astype(np.int32), (hi - offset).astype(np.int32), (place - offset).astype(np.int32), anchor, content)
                yield pa.RecordBatch.from_arrays([*ids, *(pa.array(c) for c in columns)], [*by_id, "row", "lo", "hi", "place", "anchor", "content"])

    schema = "row long, lo int, hi int, place int, anchor long, content long"
    runs = texts.select(*by_id, "row", "text").mapInArrow(scan, f"id {id_type}, {schema}" if keep_first else schema)
    spot = F.xxhash64("row", "lo")
    shared = (
        runs.groupBy("anchor")
        .agg(F.min(spot).alias("a"), F.max(spot).alias("b"), F.min("content").alias("c"), F.max("content").alias("d"))
        .where("a != b").select("anchor", (F.col("c") != F.col("d")).alias("mixed"))
    )
    repeated = runs.join(shared, "anchor").checkpoint()

    # Runs that are equal throughout are settled; of the others one of each kind is compared byte by byte.
    kinds = repeated.groupBy("anchor", "content").agg(
        (F.min(spot) != F.max(spot)).alias("whole"), F.max("mixed").alias("mixed"), F.min(F.struct(*by_id, "row", "lo", "hi", "place")).alias("one")
    )
    partial = _partial_matches(texts.select("row", "text"), kinds.where("mixed").select("anchor", "content", "one.*"), length, keep_first, contexts_at_once)
    first = [F.struct("one.row", "one.lo").alias("first")] if keep_first else []
    matches = kinds.select("anchor", "content", "whole", *first).join(partial, ["anchor", "content"], "left").where("whole OR starts IS NOT NULL")
    everything = F.struct("row", "lo") != F.col("first") if keep_first else F.col("whole")
    spans = F.when(everything, F.array(F.struct(F.col("lo").alias("a"), (F.col("hi") + length).alias("b")))).otherwise(
        F.transform("starts", lambda s: F.struct((F.col("lo") + s["a"]).alias("a"), (F.col("lo") + s["b"]).alias("b")))
    )
    removed = repeated.join(matches, ["anchor", "content"]).select("row", F.explode(spans).alias("span")).groupBy("row").agg(F.collect_list("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            kept, counts = [], []
            for k, spans in enumerate(batch.column("spans").to_pylist()):
                text = data[starts[k] : starts[k + 1]]
                change = np.zeros(len(text) + 1, np.int64)
                for span in spans or []:
                    change[span["a"]] += 1
                    change[span["b"]] -= 1
                gone = np.cumsum(change)[:-1] > 0
                kept.append(text[~gone].tobytes())
                counts.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            numbers = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(kept, pa.binary()), *(pa.array(c) for c in numbers.T)],
                ["id", "row", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    schema = f"id {id_type}, row long, kept binary, n_bytes long, n_removed long, n_spans long"
    return texts.join(removed, "row", "left").select("id", "row", "text", "spans").mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def _partial_matches(texts: DataFrame, runs: DataFrame, length: int, keep_first: bool, contexts_at_once: int) -> DataFrame:
    """For each kind of run, the matched byte ranges relative to its first start, where its first copy stands."""
    span = length - ANCHOR_BYTES + 1
    parts = runs.groupBy("anchor").agg(F.least(F.ceil(F.count("*") / contexts_at_once), F.lit(span)).cast("int").alias("parts"))
    wanted = runs.groupBy("row").agg(F.collect_list(F.struct("anchor", "content", "lo", "hi", "place")).alias("runs"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data = text.encode()
                columns = zip(*((r["anchor"], r["content"], r["place"] - r["lo"], data[r["lo"] : r["hi"] + length]) for r in runs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["anchor", "content", "distance", "data"]
                )

    def matches(table: pa.Table) -> pa.RecordBatch:
        data, starts = text_bytes(table.column("data"))
        counts = np.diff(starts) - length + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        begin = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        order, common = suffix_order(np.lib.stride_tricks.sliding_window_view(data, length)[starts[owner] + begin])
        hit = longest_previous_factors(order, common) == length
        if not keep_first:
            hit |= longest_previous_factors(len(order) - 1 - order, common)[::-1] == length
        owner, begin = owner[hit], begin[hit]
        edge = np.flatnonzero((np.diff(owner) != 0) | (np.diff(begin) != 1))
        first, last = np.concatenate([[0], edge + 1])[: len(owner)], np.concatenate([edge, [len(owner) - 1]])[: len(owner)]
        anchor, content, at = (table.column(c).to_numpy()[owner[first]] for c in ("anchor", "content", "at"))
        columns = (anchor, content, (at + begin[first]).astype(np.int32), (at + begin[last] + length).astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor and part; whole groups are compared, many small ones together."""
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, contexts_at_once):
                piece = pa.Table.from_batches([batch.slice(at, contexts_at_once)])
                held = pa.concat_tables([held, piece]) if held else piece
                anchor, part = held.column("anchor").to_numpy(), held.column("part").to_numpy()
                done = int(np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(part) != 0)]))[-1])
                if done:
                    yield matches(held.slice(0, done))
                    held = held.slice(done)
        if held:
            yield matches(held)

    strings = texts.join(wanted, "row").dropDuplicates(["row"]).select("text", "runs").mapInArrow(fetch, "anchor long, content long, distance int, data binary")
    # Equal strings have their anchor at the same distance, so a part takes the starts in one range of distances.
    tasks = strings.join(parts, "anchor").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    near, far = (F.floor((F.col("part") + k) * span / F.col("parts")).cast("int") for k in (0, 1))
    tasks = tasks.withColumn("at", F.greatest(F.lit(0), F.col("distance") - far + 1)).withColumn(
        "data", F.substring("data", F.col("at") + 1, F.col("distance") - near - F.col("at") + length)
    )
    tasks = tasks.where(F.octet_length("data") >= length).select("anchor", "part", "content", "at", "data")
    # Where it matters which copy is the first, strings are compared in the order of the corpus.
    by_place = ["id", "row", "lo"] if keep_first else []
    if keep_first:
        tasks = tasks.join(runs.select("anchor", "content", *by_place), ["anchor", "content"])
    found = tasks.repartition("anchor", "part").sortWithinPartitions("anchor", "part", *by_place).mapInArrow(compare, "anchor long, content long, a int, b int")
    return found.groupBy("anchor", "content").agg(F.collect_list(F.struct("a", "b")).alias("starts"))


def repeated_substrings_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the whole ``documents`` table keeps without its repeated 200-byte strings."""
    kept = remove_repeated_substrings(read_table(spark, tables_dir, "documents"))
    counts = kept.select("doc_id", "row", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return counts.dropDuplicates(["row"]).drop("row")
