"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each text becomes a short vector: how long it is, what characters and words it
is made of and how much it repeats itself.  Texts of either label are taken as
a normal distribution with a covariance of its own, drawn towards a round one
by as much as the number of texts leaves it uncertain.  A text's score follows
from the difference of the two log densities.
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

GOOD_AT = 0.3
# Score of every text while nothing is known about either label.
UNKNOWN = 0.5

# Kinds of bytes: small letters, capitals, digits, punctuation, spaces, line ends, beyond ASCII, control.
_KINDS = 8
_KIND = np.full(256, 3)
_KIND[:32], _KIND[127], _KIND[128:] = 7, 7, 6
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 0, 1, 2
_KIND[[9, 32]], _KIND[[10, 13]] = 4, 5
STATISTICS = _KINDS - 1 + 8
# Shares that a text without any evidence is taken to have: kinds of bytes in ordinary prose,
# then distinct words, the most frequent word, distinct groups of three words, and words said twice in a row.
_USUAL = (0.75, 0.02, 0.005, 0.02, 0.16, 0.005, 0.04, 0.8, 0.05, 0.95, 0.01)
# As many bytes and words of evidence weigh as much as the usual share.
_USUAL_BYTES, _USUAL_WORDS = 60, 20
# Mean and variance of the logarithm of a word's length in ordinary prose.
_USUAL_SIZE = (1.4, 0.5)


def _share(part: np.ndarray, whole: np.ndarray, usual: float, weight: int) -> np.ndarray:
    """Log odds of a share, drawn towards the usual one where there is little evidence."""
    return np.log((part + weight * usual) / (whole - part + weight * (1 - usual)))


def _repeats(values: np.ndarray, row: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each row, and how often its most frequent one occurs."""
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    most = np.zeros(n_rows, np.int64)
    np.maximum.at(most, row[first], np.diff(first, append=len(row)))
    return np.bincount(row[first], minlength=n_rows), most


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text; null counts as empty."""
    data, starts = text_bytes(texts)
    out = np.zeros((len(texts), STATISTICS))
    for a, b in row_blocks(starts):
        part, rows, n = data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], b - a
        length = np.diff(rows)
        of_byte = np.repeat(np.arange(n), length)
        kinds = np.bincount(of_byte * _KINDS + _KIND[part], minlength=n * _KINDS).reshape(n, _KINDS)
        hashes, first, last, word_rows = word_hashes(part, rows)
        words = np.diff(word_rows)
        of_word = np.repeat(np.arange(n), words)
        size = np.log(last - first)
        mean = (np.bincount(of_word, size, n) + _USUAL_WORDS * _USUAL_SIZE[0]) / (words + _USUAL_WORDS)
        spread = (np.bincount(of_word, (size - mean[of_word]) ** 2, n) + _USUAL_WORDS * _USUAL_SIZE[1]) / (words + _USUAL_WORDS)
        distinct, most = _repeats(hashes, of_word, n)
        # Groups of three words, where the last one is in the same text.
        whole = np.flatnonzero(of_word[2:] == of_word[:-2])
        three = mix(mix(mix(hashes[whole]) + hashes[whole + 1]) + hashes[whole + 2])
        distinct_groups, _ = _repeats(three, of_word[whole], n)
        groups = np.maximum(words - 2, 0)
        same = np.bincount(of_word[1:][(hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])], minlength=n)
        out[a:b] = np.column_stack(
            [
                *(_share(kinds[:, k], length, _USUAL[k], _USUAL_BYTES) for k in range(_KINDS - 1)),
                *(_share(part, whole, usual, _USUAL_WORDS) for part, whole, usual in zip((distinct, most, distinct_groups, same), (words, words, groups, words), _USUAL[_KINDS - 1 :])),
                np.log1p(length), mean, np.sqrt(spread),
                np.log1p(words) - np.log1p(kinds[:, 5]),
            ]
        )
    return out


def with_statistics(docs: DataFrame, text_col: str = "text", stats_col: str = "stats") -> DataFrame:
    """Append the statistics of each whole text; an existing ``stats_col`` is replaced."""

    @F.arrow_udf("array<double>")
    def stats(texts: pa.Array) -> pa.Array:
        found = text_statistics(texts)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * STATISTICS, found.ravel())

    return docs.withColumn(stats_col, stats(F.col(text_col).cast("string")))


@dataclass
class Discriminant:
    """Scale of the statistics and, for labels 0 and 1, mean, Cholesky factor of the covariance and log prior less half its log determinant."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]

    def score(self, stats: np.ndarray) -> np.ndarray:
        x = ((stats - self.centre) / self.scale).T
        bad, good = (
            offset - 0.5 * (np.linalg.solve(factor, x - mean[:, None]) ** 2).sum(axis=0)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        )
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def shrunk(covariance: np.ndarray, n: int) -> np.ndarray:
    """A sample covariance of ``n`` rows drawn towards a multiple of the identity (oracle approximating shrinkage)."""
    p = len(covariance)
    level, squares = np.trace(covariance) / p, (covariance**2).sum()
    apart = (n + 1 - 2 / p) * (squares - p * level**2)
    weight = 1.0 if apart <= 0 else min(1.0, ((1 - 2 / p) * squares + (p * level) ** 2) / apart)
    return (1 - weight) * covariance + (weight * level + 1e-6) * np.eye(p)


def train_quality(labelled: DataFrame, stats_col: str = "stats", label_col: str = "quality") -> Discriminant | None:
    """Fit on every row with label 0 or 1; None unless both labels have two rows at least.

    Tasks add up statistics and their products per label, so the driver gets
    a few hundred sums, however many rows there are.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1) & F.col(stats_col).isNotNull()).select(F.col(label_col).cast("int").alias("label"), F.col(stats_col).alias("stats"))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
        for batch in batches:
            x = batch.column("stats").flatten().to_numpy().reshape(len(batch), STATISTICS)
            x, label = np.column_stack([np.ones(len(x)), x]), batch.column("label").to_numpy()
            for k in (0, 1):
                total[k] += x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = rows.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(2 * (STATISTICS + 1) ** 2)
    for cell, value in sums:
        total[cell] = value
    total = total.reshape(2, STATISTICS + 1, STATISTICS + 1)
    counts = total[:, 0, 0]
    if counts.min() < 2:
        return None
    centre = total[:, 0, 1:].sum(axis=0) / counts.sum()
    scale = np.sqrt(np.maximum(np.diag(total.sum(axis=0))[1:] / counts.sum() - centre**2, 1e-12))
    model = Discriminant(centre, scale, [], [], [])
    for n, sums_of_label in zip(counts, total):
        mean = sums_of_label[0, 1:] / n
        covariance = (sums_of_label[1:, 1:] / n - np.outer(mean, mean)) / np.outer(scale, scale)
        factor = np.linalg.cholesky(shrunk(covariance, int(n)))
        model.means.append((mean - centre) / scale)
        model.factors.append(factor)
        model.offsets.append(float(np.log(n / counts.sum()) - np.log(np.diag(factor)).sum()))
    return model


def score_quality(docs: DataFrame, model: Discriminant | None, stats_col: str = "stats", score_col: str = "score") -> DataFrame:
    """Append ``score_col``, 0 to 1, higher the likelier label 1; ``UNKNOWN`` without a model.

    Every row and column is kept; an existing ``score_col`` is replaced.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(UNKNOWN))

    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(model.score(stats.flatten().to_numpy().reshape(len(stats), STATISTICS)))

    return docs.withColumn(score_col, score(F.col(stats_col)))


def in_holdout(id_col: str = "doc_id") -> F.Column:
    """A fifth of the ids, by checksum of the id as text, is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was held out of training.

    Texts are read once: their statistics are written to the checkpoint folder
    and serve training and scoring.
    """
    stats = with_statistics(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "stats").checkpoint()
    labels = read_table(spark, tables_dir, "labels").where("quality in (0, 1)").where(~in_holdout()).select("doc_id", "quality")
    scored = score_quality(stats, train_quality(stats.join(labels, "doc_id")))
    return scored.select("doc_id", in_holdout().alias("held_out"), "score", (F.col("score") >= GOOD_AT).cast("int").alias("predicted"))
