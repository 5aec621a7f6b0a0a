"""Benchmark passages in documents, found by latent semantic retrieval and confirmed word by word.

Texts are read as overlapping passages of words.  Passages become TF-IDF
vectors over the terms (words and word pairs) of the benchmark; a randomised
singular value decomposition of all passages that could match gives the latent
space in which the cosine to every benchmark passage selects candidates.  A
candidate counts when the longest common subsequence of words covers enough of
the item, and of its answer where one is given, so lightly reworded copies are
found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.shingles import mix, row_blocks, text_bytes, word_hashes
from sensorlake.sources.tables import read_table

PASSAGE_WORDS = 32
PASSAGE_STRIDE = 16
LATENT_SIZE = 256
MIN_COSINE = 0.25
MIN_SHARE = 0.7
MIN_ANSWER_SHARE = 0.6
# A passage can match only with at least this part of a benchmark passage's weight.
MIN_WEIGHT = 0.5
# Benchmark items held in memory at once; more are searched in further blocks.
ITEMS_PER_BLOCK = 5000
WORDS_PER_BLOCK = 100_000
PARTITIONS_PER_SUM = 8
# How passages are multiplied: so many at once, with so many of their terms in a dense matrix.
PASSAGES_AT_ONCE = 2048
DENSE_TERMS = 512

_PAIR = np.uint64(0x9FB21C651E98DF25)
_WORD = r"[^\x00-/:-@\[-`{-\x7F]+"


@dataclass
class _Items:
    """A block of benchmark items: words, answers, terms and passages, small enough to send to tasks."""

    ids: list
    words: list[np.ndarray]
    answers: list[int | None]  # first word of the answer, if there is one
    terms: np.ndarray  # sorted term hashes
    passage_item: np.ndarray
    passage_terms: list[np.ndarray]
    slots: np.ndarray  # open table from the low bits of a hash to terms


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    min_share: float = MIN_SHARE,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    Returns the document id, the item id, ``share`` (part of the item's words
    found in order) and ``answer_share`` (the same for its answer in the column
    ``answer_col``, which must be present too; null for items without one).

    Null or wordless texts and items match nothing, rows without an id are
    skipped, repeated rows count once, and an empty table on either side gives
    an empty result.  Columns other than those named are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    answer = F.lit(None) if answer_col is None else F.col(answer_col)
    rows = items.select(
        F.col(item_id_col).alias("item"), F.col(item_text_col).cast("string").alias("text"), answer.cast("string").alias("answer")
    ).where("item IS NOT NULL AND text IS NOT NULL").distinct()
    item_type = rows.schema["item"].dataType.simpleString()
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, share double, answer_share double"
    n_words = F.regexp_count(F.concat_ws("\n", "text", "answer"), F.lit(_WORD))
    size = rows.agg(F.count("*").alias("items"), F.coalesce(F.sum(n_words), F.lit(0)).alias("words")).first()
    blocks = max(-(-size["items"] // items_per_block), -(-size["words"] // WORDS_PER_BLOCK))
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(blocks):
        block = _items(rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toPandas())
        if len(block.terms):
            found = found.union(_search(texts, block, min_share, schema))
    best = found.groupBy("id", "item").agg(F.max(F.struct("share", "answer_share")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "best.share", "best.answer_share")


def _items(rows) -> _Items:
    texts = [t if a is None else f"{t}\n{a}" for t, a in zip(rows["text"], rows["answer"])]
    hashes, first, _, word_rows = word_hashes(*(parts := text_bytes(pa.array(texts, pa.string()))), letters_only=True)
    ids, words, answers, passage_item, passage_hashes = [], [], [], [], []
    for k, text in enumerate(texts):
        mine = hashes[word_rows[k] : word_rows[k + 1]]
        if not len(mine):
            continue
        answer = len((rows["answer"][k] or "").encode())
        begin = int(np.searchsorted(first[word_rows[k] : word_rows[k + 1]], parts[1][k + 1] - answer))
        ids.append(rows["item"][k])
        words.append(mine)
        answers.append(begin if begin < len(mine) else None)
        for start in range(0, max(1, len(mine) - PASSAGE_STRIDE), PASSAGE_STRIDE):
            passage_item.append(len(ids) - 1)
            passage_hashes.append(_terms(mine[start : start + PASSAGE_WORDS]))
    terms = np.unique(np.concatenate(passage_hashes)) if passage_hashes else np.zeros(0, np.uint64)
    # At least half of the slots, a power of two, stay open.
    slots = np.full(max(1 << 20, 1 << (2 * len(terms)).bit_length()), -1, np.int32)
    for k, at in enumerate((terms & np.uint64(len(slots) - 1)).astype(np.int64)):
        while slots[at] >= 0:
            at = (at + 1) % len(slots)
        slots[at] = k
    return _Items(ids, words, answers, terms, np.array(passage_item), [np.searchsorted(terms, p) for p in passage_hashes], slots)


def _terms(words: np.ndarray) -> np.ndarray:
    return np.concatenate([words, mix(words[:-1] * _PAIR + words[1:])])


def _find(hashes: np.ndarray, items: _Items) -> np.ndarray:
    """Index of each hash among the benchmark's terms, or -1."""
    at = (hashes & np.uint64(len(items.slots) - 1)).astype(np.int64)
    out = np.full(len(hashes), -1, np.int32)
    open_ = np.arange(len(hashes))
    while len(open_):
        slot = items.slots[at[open_]]
        used = slot >= 0
        open_, slot = open_[used], slot[used]
        same = items.terms[slot] == hashes[open_]
        out[open_[same]] = slot[same]
        open_ = open_[~same]
        at[open_] = (at[open_] + 1) % len(items.slots)
    return out


def _passages(texts: pa.Array, items: _Items) -> Iterator[tuple]:
    """For each block of rows: every word as a benchmark term or -1, where passages lie, and the terms of each."""
    data, starts = text_bytes(texts)
    for a, b in row_blocks(starts):
        words, _, _, word_rows = word_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], letters_only=True)
        count = np.diff(word_rows)
        passages = np.where(count > 0, 1 + np.maximum(0, -(-(count - PASSAGE_WORDS) // PASSAGE_STRIDE)), 0)
        before = np.cumsum(passages) - passages
        row = np.repeat(np.arange(b - a), count)
        position = np.arange(len(words)) - word_rows[row]
        single, pair = _find(words, items), _find(_terms(words)[len(words) :], items)
        at = np.concatenate([np.flatnonzero(single >= 0), np.flatnonzero(pair >= 0)])
        term = np.concatenate([single[single >= 0], pair[pair >= 0]])
        within = np.concatenate([np.ones((single >= 0).sum(), bool), row[np.flatnonzero(pair >= 0)] == row[np.flatnonzero(pair >= 0) + 1]])
        at, term = at[within], term[within]
        last = position[at] // PASSAGE_STRIDE
        held = []
        for back in range(-(-PASSAGE_WORDS // PASSAGE_STRIDE)):
            nth = last - back
            fits = (nth >= 0) & (nth < passages[row[at]])
            held.append(np.stack([before[row[at][fits]] + nth[fits], term[fits]]))
        passage, term = np.concatenate(held, axis=1)
        # Sorted here, as np.unique hashes the values first, which takes several times as long.
        key = np.sort(passage * len(items.terms) + term)
        key = key[np.diff(key, prepend=-1) > 0]
        owner = np.repeat(np.arange(b - a), passages)
        begin = (np.arange(len(owner)) - before[owner]) * PASSAGE_STRIDE
        yield a, single, word_rows, owner, begin, key // len(items.terms), key % len(items.terms)


def _search(texts: DataFrame, items: _Items, min_share: float, schema: str) -> DataFrame:
    idf = _inverse_frequencies(texts, items)
    weights = np.array([np.sqrt((idf[np.unique(p)] ** 2).sum()) for p in items.passage_terms])
    least = MIN_WEIGHT * weights.min()
    reach = max(map(len, items.words))
    id_type = texts.schema["id"].dataType.simpleString()

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, words, word_rows, owner, begin, passage, term in _passages(batch.column("text"), items):
                weight = np.sqrt(np.bincount(passage, idf[term] ** 2, minlength=len(owner)))
                kept = np.flatnonzero(weight >= least)
                bounds = np.searchsorted(passage, np.stack([kept, kept + 1]))
                around = [
                    words[word_rows[r] + max(0, s - reach) : min(word_rows[r + 1], word_rows[r] + s + PASSAGE_WORDS + reach)]
                    for r, s in zip(owner[kept], begin[kept])
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(a + owner[kept])),
                        pa.array([term[i:j].astype(np.int32) for i, j in bounds.T], pa.list_(pa.int32())),
                        pa.array(around, pa.list_(pa.int32())),
                        pa.array(np.minimum(begin[kept], reach).astype(np.int32)),
                    ],
                    ["id", "terms", "around", "lead"],
                )

    passages = texts.mapInArrow(select, f"id {id_type}, terms array<int>, around array<int>, lead int").checkpoint()
    basis = _latent_basis(passages.select("terms"), items, idf)
    query = _latent([np.unique(p) for p in items.passage_terms], idf, basis)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [_word_masks(np.searchsorted(items.terms, w)) for w in items.words]
        for batch in batches:
            rows, found = [], []
            for k in range(0, len(batch), PASSAGES_AT_ONCE):
                part = batch.slice(k, PASSAGES_AT_ONCE)
                close = _latent(_lists(part.column("terms")), idf, basis) @ query.T >= MIN_COSINE
                around, lead = _lists(part.column("around")), part.column("lead").to_pylist()
                for row, item in sorted({(r, int(items.passage_item[q])) for r, q in zip(*np.nonzero(close))}):
                    words, answer = items.words[item], items.answers[item]
                    # Each item looks no further than its own length, whatever others need.
                    near = around[row][max(0, lead[row] - len(words)) : lead[row] + PASSAGE_WORDS + len(words)]
                    hits = _closest_copy(masks[item], len(words), near, min_share)
                    share = hits.bit_count() / len(words)
                    tail = None if answer is None else (hits >> answer).bit_count() / (len(words) - answer)
                    if share >= min_share and (tail is None or tail >= MIN_ANSWER_SHARE):
                        rows.append(k + row)
                        found.append((items.ids[item], share, tail))
            item_type = pa.array(items.ids).type
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, (item_type, pa.float64(), pa.float64())))],
                ["id", "item", "share", "answer_share"],
            )

    return passages.mapInArrow(confirm, schema)


def _lists(column: pa.Array) -> list[np.ndarray]:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy() - column.offsets[0].as_py()
    return [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _inverse_frequencies(texts: DataFrame, items: _Items) -> np.ndarray:
    """Log inverse share of passages that hold each benchmark term, over every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passages = np.zeros(len(items.terms) + 1, np.int64), 0
        for batch in batches:
            for *_, owner, _, _, term in _passages(batch.column("text"), items):
                held[:-1] += np.bincount(term, minlength=len(items.terms))
                passages += len(owner)
        held[-1] = passages
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    counts = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(len(items.terms) + 1)
    held[counts["term"]] = counts["n"]
    return np.log((held[-1] + 2) / (held[:-1] + 1))


def _weights(passages: list[np.ndarray], idf: np.ndarray) -> tuple:
    """The TF-IDF matrix of passages (lists of distinct terms), rows of unit length, in two parts.

    The most frequent terms are columns of a dense matrix, as they hold most
    entries; of the others row, term and weight are listed.
    """
    term = np.concatenate([*passages, np.zeros(0, np.int64)]).astype(np.int64)
    row = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
    weight = idf[term]
    length = np.sqrt(np.bincount(row, weight**2, minlength=len(passages)))
    weight = (weight / np.maximum(length, 1e-12)[row]).astype(np.float32)
    common = np.argsort(-np.bincount(term, minlength=len(idf)), kind="stable")[:DENSE_TERMS]
    column = np.full(len(idf), -1)
    column[common] = np.arange(len(common))
    dense = np.zeros((len(passages), len(common)), np.float32)
    inside = column[term] >= 0
    dense[row[inside], column[term[inside]]] = weight[inside]
    return common, dense, row[~inside], term[~inside], weight[~inside, None]


def _add_rows(out: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of ``out`` that ``at`` names; rows for one place add up."""
    if len(at):
        order = np.argsort(at, kind="stable")
        first = np.flatnonzero(np.diff(at[order], prepend=-1))
        out[at[order][first]] += np.add.reduceat(rows[order], first, axis=0)


def _projected(weights: tuple, basis: np.ndarray) -> np.ndarray:
    common, dense, row, term, weight = weights
    out = dense @ basis[common]
    _add_rows(out, row, basis[term] * weight)
    return out


def _latent(passages: list[np.ndarray], idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors of passages (lists of distinct terms) in the latent space."""
    out = _projected(_weights(passages, idf), basis)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def _latent_basis(passages: DataFrame, items: _Items, idf: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of all passages, by randomised subspace iteration.

    Each round multiplies the passages' Gram matrix with a thin matrix: tasks
    return sums for the terms they hold, which Spark adds up per term.  The
    driver holds terms of the benchmark x latent size only.
    """
    size = min(LATENT_SIZE, len(items.terms))
    basis = np.random.default_rng(11).normal(size=(len(items.terms), size)).astype(np.float32)
    own = [np.unique(p) for p in items.passage_terms]
    for _ in range(rounds):
        basis = np.linalg.qr(_gram_product(own, idf, basis) + _distributed_product(passages, idf, basis))[0]
    return basis


def _gram_product(passages: list[np.ndarray], idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum over passages a of unit length: a (a . basis)."""
    out = np.zeros_like(basis)
    for k in range(0, len(passages), PASSAGES_AT_ONCE):
        common, dense, row, term, weight = weights = _weights(passages[k : k + PASSAGES_AT_ONCE], idf)
        latent = _projected(weights, basis)
        out[common] += dense.T @ latent
        _add_rows(out, term, latent[row] * weight)
    return out


def _distributed_product(passages: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros_like(basis)
        for batch in batches:
            out += _gram_product(_lists(batch.column("terms")), idf, basis)
        some = np.flatnonzero(out.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), _rows(out[some])], ["term", "row"])

    def add(table: pa.Table) -> pa.Table:
        terms, inverse = np.unique(table.column("term").to_numpy(), return_inverse=True)
        out = np.zeros((len(terms), basis.shape[1]))
        np.add.at(out, inverse, table.column("row").combine_chunks().flatten().to_numpy().reshape(-1, basis.shape[1]))
        return pa.table({"term": terms, "row": _rows(out)})

    schema = "term long, row array<float>"
    # A sum is as large as the benchmark's vocabulary, whatever it covers: few tasks add up many partitions.
    few = passages.coalesce(max(1, passages.rdd.getNumPartitions() // PARTITIONS_PER_SUM))
    parts = few.mapInArrow(multiply, schema).groupBy((F.col("term") % 64).alias("part")).applyInArrow(add, schema).toArrow()
    out = np.zeros_like(basis)
    if len(parts):
        out[parts.column("term").to_numpy()] = parts.column("row").combine_chunks().flatten().to_numpy().reshape(-1, basis.shape[1])
    return out


def _rows(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def _word_masks(words: np.ndarray) -> dict[int, int]:
    masks: dict[int, int] = {}
    for k, word in enumerate(words.tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    return masks


def _common_subsequence(masks: dict[int, int], n_words: int, text: np.ndarray) -> int:
    """Bits of the item's words at which the longest common subsequence with ``text`` grows.

    The usual table, a row of it at a time as the bits of one integer.
    """
    full = (1 << n_words) - 1
    row = full
    for word in text.tolist():
        match = masks.get(word)
        if match:
            common = row & match
            row = ((row + common) | (row - common)) & full
    return full & ~row


def _closest_copy(masks: dict[int, int], n_words: int, text: np.ndarray, min_share: float) -> int:
    """The item's words found in order within one and a half times its length, where most are.

    Words of a topic turn up in order by chance in a text much longer than the item.
    """
    # Words that no item holds cannot be part of a common subsequence.
    hits = _common_subsequence(masks, n_words, text[text >= 0])
    span, step = n_words + n_words // 2, max(1, n_words // 8)
    if len(text) <= span or hits.bit_count() < min_share * n_words:
        return hits
    windows = (text[k : k + span] for k in range(0, len(text) - span + step, step))
    return max((_common_subsequence(masks, n_words, w) for w in windows), key=int.bit_count)


def leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in the whole ``documents`` table."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
