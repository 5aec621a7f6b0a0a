"""Toxicity scores from a recurrent network over every overlapping window of a text.

A word enters the network as character and word evidence: how much more often
its hash, and the hashes of its character groups, occur in toxic than in clean
training texts.  A bidirectional gated network with attention pooling reads
windows of words; a text scores as high as its most toxic window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.gated_network import Adam, Params, gradients, logits, new_params
from sensorlake.llm.sampling import fit_in_task, sample_per_label
from sensorlake.llm.shingles import LETTER, mix, powers, row_blocks, text_bytes, word_bounds
from sensorlake.sources.tables import read_table

WINDOW_WORDS = 64
WINDOW_STRIDE = 32
CHARACTER_GROUPS = (3, 5, 7)
HASH_BITS = 18
TOXIC_AT = 0.7

# Bounds of the labelled sample that one task trains on.
SAMPLE_PER_CLASS = 2000
SAMPLE_MAX_CHARS = 20_000

_U = np.uint64
_BASE = _U(0xA24BAED4963EE407)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += _U(32)
_VALUES = mix(_FOLDED + _U(77))


@dataclass
class ToxicityModel:
    """Evidence tables, network weights and the final calibration."""

    evidence: np.ndarray  # (1 + character groups, buckets)
    network: Params
    calibration: np.ndarray


def train_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample_per_class: int | None = SAMPLE_PER_CLASS,
    max_chars: int = SAMPLE_MAX_CHARS,
    epochs: int = 8,
    seed: int = 7,
) -> ToxicityModel | None:
    """Fit the model on about ``sample_per_class`` texts of each label (0 and 1), or on all rows if None.

    The sample does not depend on partitioning; texts over ``max_chars`` are not trained on.  Rows with a
    null text or label are ignored.  Without texts of both labels there is
    nothing to learn and the result is None.

    Evidence for one half of the sample comes from the other half's labels, so
    the network learns how far to trust words it has not seen itself.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label"), F.xxhash64(*labelled.columns).alias("row"))
    rows = rows.where((F.length("text") > 0) & (F.length("text") <= max_chars) & F.col("label").isin(0, 1))
    sample = rows if sample_per_class is None else sample_per_label(rows, "label", sample_per_class)
    return fit_in_task(sample, lambda table: _fit(table, epochs, seed))


def _fit(sample: pa.Table, epochs: int, seed: int) -> ToxicityModel | None:
    sample = sample.sort_by([("label", "ascending"), ("row", "ascending")])
    texts, label = sample.column("text").combine_chunks(), sample.column("label").to_numpy()
    if len(np.unique(label)) < 2:
        return None

    buckets, word_rows = _buckets(texts)
    half = np.random.default_rng(seed).permutation(len(label)) % 2
    tables = [_evidence(buckets, word_rows, label, half == k) for k in (0, 1)]
    inputs = np.where(np.repeat(half, np.diff(word_rows))[:, None] == 0, _lookup(buckets, tables[1]), _lookup(buckets, tables[0]))
    windows, owner = _windows(word_rows)

    network = new_params(inputs.shape[1], 8, seed)
    optimiser, rng = Adam(network, 0.01), np.random.default_rng(seed)
    strength = inputs.max(axis=1)
    guess = np.array([strength[a:b].max() for a, b in windows], np.float32)
    for epoch in range(epochs):
        # A toxic text need not be toxic throughout: its strongest window stands for it.
        top = _strongest(guess, owner, len(label))
        others = rng.permutation(np.flatnonzero(label[owner] == 0))[: len(label)]
        chosen = rng.permutation(np.concatenate([top, others]))
        for k in range(0, len(chosen), 128):
            part = chosen[k : k + 128]
            x, mask = _stack(inputs, windows[part])
            optimiser.apply(gradients(x, mask, label[owner[part]].astype(np.float32), network)[1])
        guess = _window_logits(inputs, windows, network)
    traits, filled = _text_traits(guess, owner, len(label))
    calibration = _calibrate(traits, label[filled])
    return ToxicityModel(_evidence(buckets, word_rows, label, np.ones(len(label), bool)), network, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Append ``score_col``, 0 to 1, from every window of the whole text.

    Null texts and texts without a word score 0, as does everything when there
    is no model.  Only ``text_col`` is an input; every row and column is kept,
    and an existing ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    if model is None:
        return docs.withColumn(score_col, F.lit(0.0))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(text_scores(texts, model))

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))


def text_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    data, starts = text_bytes(texts)
    out = np.zeros(len(texts))
    for a, b in row_blocks(starts):
        buckets, word_rows = _buckets_of(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        windows, owner = _windows(word_rows)
        if len(windows):
            guess = _window_logits(_lookup(buckets, model.evidence), windows, model.network)
            traits, filled = _text_traits(guess, owner, b - a)
            out[a + filled] = 1 / (1 + np.exp(-np.clip(traits @ model.calibration, -30, 30)))
    return out


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, starts = text_bytes(texts)
    parts, rows = [], [np.zeros(1, np.int64)]
    for a, b in row_blocks(starts):
        buckets, word_rows = _buckets_of(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
        parts.append(buckets)
        rows.append(rows[-1][-1] + word_rows[1:])
    return [np.concatenate([p[k] for p in parts]) for k in range(2)], np.concatenate(rows)


def _buckets_of(data: np.ndarray, starts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash buckets of each word, the padded buckets of its character groups, and each row's first word."""
    first, last = word_bounds(LETTER[data], starts)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=total[1:])
    inverse = powers(_INVERSE, len(data) + 1)
    shift = _U(64 - HASH_BITS)
    word = (mix((total[last] - total[first]) * inverse[first]) >> shift).astype(np.int32)
    groups = []
    for size in CHARACTER_GROUPS:
        # Groups at the start of a word, where stems are, have buckets of their own.
        groups.append(np.full(len(first), -1, np.int32))
        fits = last - first >= size
        at = first[fits]
        groups[-1][fits] = (mix((total[at + size] - total[at]) * inverse[at] + _U(size)) >> shift).astype(np.int32)
    return [word, np.stack(groups, axis=1).reshape(len(first), len(CHARACTER_GROUPS))], np.searchsorted(first, starts)


def _evidence(buckets: list[np.ndarray], word_rows: np.ndarray, label: np.ndarray, use: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of the shares of toxic and clean texts that hold each bucket."""
    row = np.repeat(np.arange(len(label)), np.diff(word_rows))
    seen = use[row]
    tables = []
    for column in (buckets[0], *buckets[1].T):
        held = seen & (column >= 0)
        texts = np.unique(row[held].astype(np.int64) << HASH_BITS | column[held])
        toxic = label[texts >> HASH_BITS] == 1
        bucket = texts & ((1 << HASH_BITS) - 1)
        counts = [np.bincount(bucket[toxic == k], minlength=1 << HASH_BITS) for k in (True, False)]
        totals = [(use & (label == k)).sum() for k in (1, 0)]
        tables.append(np.log((counts[0] + 1) / (totals[0] + 2)) - np.log((counts[1] + 1) / (totals[1] + 2)) - np.log((totals[1] + 2) / (totals[0] + 2)))
    return np.stack(tables).astype(np.float32)


def _lookup(buckets: list[np.ndarray], evidence: np.ndarray) -> np.ndarray:
    columns = [evidence[0][buckets[0]]]
    columns += [np.where(c >= 0, table[c], np.float32(0)) for table, c in zip(evidence[1:], buckets[1].T)]
    return np.stack(columns, axis=1)


def _windows(word_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of every window, and the row it belongs to."""
    words = np.diff(word_rows)
    count = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW_WORDS) // WINDOW_STRIDE)), 0)
    owner = np.repeat(np.arange(len(words)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begin = word_rows[owner] + nth * WINDOW_STRIDE
    return np.stack([begin, np.minimum(begin + WINDOW_WORDS, word_rows[owner + 1])], axis=1), owner


def _stack(inputs: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = windows[:, 0] + np.arange(WINDOW_WORDS)[:, None]
    mask = at < windows[:, 1]
    return inputs[np.where(mask, at, 0)] * mask[:, :, None], mask


def _window_logits(inputs: np.ndarray, windows: np.ndarray, network: Params, rows: int = 1024) -> np.ndarray:
    parts = [logits(*_stack(inputs, windows[k : k + rows]), network) for k in range(0, len(windows), rows)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def _strongest(guess: np.ndarray, owner: np.ndarray, n_rows: int) -> np.ndarray:
    """The window with the highest value of each row that has any."""
    order = np.lexsort((guess, owner))
    return order[np.flatnonzero(np.diff(owner[order], append=n_rows))]


def _text_traits(guess: np.ndarray, owner: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Highest window logit, log of the number of windows and a constant, for each row with words.

    The number counts because a long clean text has more chances of one odd window.
    """
    filled, count = np.unique(owner, return_counts=True)
    top = guess[_strongest(guess, owner, n_rows)]
    return np.stack([top, np.log(count), np.ones(len(top))], axis=1).astype(float), filled


def _calibrate(traits: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on a text's traits (Newton steps, drawn towards the raw logit)."""
    prior = np.array([1.0, 0.0, 0.0])
    beta = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(traits @ beta, -30, 30)))
        hessian = (traits * (p * (1 - p))[:, None]).T @ traits + 0.1 * np.eye(3)
        beta = beta + np.linalg.solve(hessian, traits.T @ (label - p) - 0.1 * (beta - prior))
    return beta


def in_holdout(id_col: str = "doc_id") -> F.Column:
    """A third of the ids, by checksum of the id as text, is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """The model of the ``docs`` that ``labels`` (doc_id, toxic) marks, without the held-out third.

    The sample is drawn from the labels, about ``SAMPLE_PER_CLASS`` ids of
    each, and goes to the texts; no other text leaves its task.
    """
    known = labels.where("toxic in (0, 1)").where(~in_holdout()).select("doc_id", "toxic")
    picked = F.broadcast(sample_per_label(known, "toxic", SAMPLE_PER_CLASS))
    return train_toxicity(docs.select("doc_id", "text").join(picked, "doc_id"), sample_per_class=None)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_on_labels(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", in_holdout().alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))
