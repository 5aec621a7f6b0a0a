"""Document rates that bring a corpus to target shares of domains.

A classifier learned from labelled rows gives every document a posterior over
domains, so a document can count towards several.  Projected gradient least
squares then fits a nonnegative rate per document such that the expected
tokens of each domain meet the targets while rates stay near one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.sampling import fit_in_task, sample_per_label
from sensorlake.llm.shingles import row_blocks, text_bytes, word_hashes
from sensorlake.sources.tables import read_table

FEATURE_BITS = 12
# Bounds of the labelled sample that one task trains on.
SAMPLE_PER_DOMAIN = 1500
SAMPLE_MAX_CHARS = 20_000
MAX_STEPS = 30
TOLERANCE = 1e-6


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray  # (features + 1, domains)


def train_domains(
    labelled: DataFrame,
    text_col: str = "text",
    domain_col: str = "lang",
    sample_per_domain: int = SAMPLE_PER_DOMAIN,
    max_chars: int = SAMPLE_MAX_CHARS,
) -> DomainModel | None:
    """Softmax regression of the domain on hashed word shares.

    Fits about ``sample_per_domain`` texts of each domain, of at most ``max_chars`` characters.  Rows with a null
    text or domain are ignored; without any the result is None.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(domain_col).cast("string").alias("domain"), F.xxhash64(*labelled.columns).alias("row"))
    rows = rows.where((F.length("text") > 0) & (F.length("text") <= max_chars) & F.col("domain").isNotNull())
    return fit_in_task(sample_per_label(rows, "domain", sample_per_domain), _train)


def _train(sample: pa.Table) -> DomainModel:
    sample = sample.sort_by([("domain", "ascending"), ("row", "ascending")])
    domains, label = np.unique(sample.column("domain").to_pylist(), return_inverse=True)
    domains = domains.tolist()
    x = np.concatenate([f for _, f in _features(sample.column("text").combine_chunks())])
    target = np.eye(len(domains), dtype=np.float32)[label]
    balance = (1 / np.bincount(label, minlength=len(domains)))[label][:, None].astype(np.float32) / len(domains)
    weights, speed = np.zeros((x.shape[1], len(domains)), np.float32), 0.0
    for _ in range(150):
        gradient = x.T @ ((_softmax(x @ weights) - target) * balance) + 1e-5 * weights
        speed = 0.9 * speed - gradient
        weights = weights + speed
    return DomainModel(domains, weights)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word counts and scaled shares of hashed words, with a constant, per block of rows."""
    data, starts = text_bytes(texts)
    for a, b in row_blocks(starts):
        hashes, _, _, word_rows = word_hashes(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a], letters_only=True)
        counts = np.diff(word_rows)
        for first in range(0, b - a, 1024):
            last = min(first + 1024, b - a)
            part = slice(word_rows[first], word_rows[last])
            row = np.repeat(np.arange(last - first), counts[first:last])
            bucket = (hashes[part] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            shares = np.bincount(row << FEATURE_BITS | bucket, minlength=(last - first) << FEATURE_BITS).reshape(last - first, -1)
            scaled = 20 * shares / np.maximum(counts[first:last, None], 1)
            yield counts[first:last], np.concatenate([scaled, np.ones((last - first, 1))], axis=1).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def mix_to_targets(
    docs: DataFrame,
    model: DomainModel | None,
    targets: Mapping[str, float] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Append ``n_tokens``, ``domain``, ``rate`` and ``copies`` to every document.

    ``targets`` are relative weights per domain of the model (a domain left out
    gets none; by default all are equal); the total number of tokens stays as
    it is.  ``domain`` is the likeliest one, ``rate`` the expected number of
    copies, and ``copies`` a whole number that equals the rate on average,
    drawn from a hash of the row and so the same in every run.

    Every row is kept.  Null and empty texts have no tokens and keep rate 1, as
    do all rows without a model; columns named like the new ones are replaced.
    A target that cannot be met (no document leans to its domain) is approached
    as closely as least squares allows.
    """
    docs = docs.drop("n_tokens", "domain", "rate", "copies")
    if model is None:
        return docs.withColumns({"n_tokens": F.lit(0).cast("long"), "domain": F.lit(None).cast("string"), "rate": F.lit(1.0), "copies": F.lit(1)})
    weights = np.array([(targets or dict.fromkeys(model.domains, 1.0)).get(d, 0.0) for d in model.domains], float)
    if weights.min() < 0 or weights.sum() <= 0:
        raise ValueError("target weights must be nonnegative and name a domain of the model")

    @F.arrow_udf("struct<n_tokens: long, posterior: array<double>>")
    def classify(texts: pa.Array) -> pa.Array:
        counts, posterior = [np.zeros(0, np.int64)], [np.zeros((0, len(model.domains)))]
        for n, x in _features(texts):
            counts.append(n)
            posterior.append(_softmax(x @ model.weights).astype(float))
        flat = np.concatenate(posterior)
        offsets = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(offsets, flat.ravel())], ["n_tokens", "posterior"])

    members = docs.withColumn("_member", classify(F.col(text_col).cast("string")))
    steps = _fit(members.select("_member.*").where("n_tokens > 0").checkpoint(), weights / weights.sum())

    @F.arrow_udf("double")
    def rate(posterior: pa.Array) -> pa.Array:
        return pa.array(_rates(posterior.flatten().to_numpy().reshape(-1, len(model.domains)), steps))

    likeliest = F.array_position("_member.posterior", F.array_max("_member.posterior")).cast("int") - 1
    draw = F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 30)) / float(1 << 30)
    filled = F.col("n_tokens") > 0
    return (
        members.withColumns({
            "n_tokens": F.col("_member.n_tokens"),
            "domain": F.when(F.col("_member.n_tokens") > 0, F.get(F.array(*map(F.lit, model.domains)), likeliest)),
            "rate": rate("_member.posterior"),
        })
        .withColumn("rate", F.when(filled, F.col("rate")).otherwise(1.0))
        .withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
        .drop("_member")
    )


def _rates(posterior: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after the given gradient steps; each keeps them nonnegative."""
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.maximum(0, rate - posterior @ step)
    return rate


def _fit(members: DataFrame, targets: np.ndarray) -> list[np.ndarray]:
    """Projected gradient steps on the squared gap between expected and target domain shares.

    A document's gradient is its posterior times the gap, so a step is one
    vector over domains, and rates follow from the steps: no pass writes them.
    Each pass sums the shares, and the curvature of documents with a positive
    rate, which scales the step.
    """
    size = len(targets)
    steps: list[np.ndarray] = []
    for _ in range(MAX_STEPS):

        def add(batches: Iterator[pa.RecordBatch], steps: list[np.ndarray] = steps) -> Iterator[pa.RecordBatch]:
            total, share, curve = 0.0, np.zeros(size), np.zeros((size, size))
            for batch in batches:
                p = batch.column("posterior").flatten().to_numpy().reshape(-1, size)
                n, rate = batch.column("n_tokens").to_numpy().astype(float), _rates(p, steps)
                total += n.sum()
                share += (n * rate) @ p
                curve += (p * (n * (rate > 0))[:, None]).T @ p
            values = np.concatenate([[total], share, curve.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

        sums = members.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        if sums.empty:
            break
        values = sums.sort_values("place")["value"].to_numpy()
        if values[0] <= 0:
            break
        gap = values[1 : size + 1] / values[0] - targets
        if np.abs(gap).max() < TOLERANCE:
            break
        curve = values[size + 1 :].reshape(size, size) / values[0]
        steps.append(np.linalg.solve(curve + 1e-6 * np.eye(size), gap))
    return steps


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that give every language of ``documents`` the same expected number of tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_to_targets(docs, train_domains(docs)).select("doc_id", "source", "domain", "n_tokens", "rate", "copies")
