"""Text quality on held-out texts, and the shrinkage and densities behind it."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm.quality import Discriminant, in_holdout, quality_of_documents, score_quality, shrunk, text_statistics, train_quality, with_statistics


def prose(rng, n):
    return " ".join("".join(rng.choices("aeinorstlu", k=rng.randint(2, 9))) + rng.choice(["", "", "", ".", ","]) for _ in range(n))


def junk(rng, n):
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(["buy now"] * n)
    return prose(rng, n).upper().replace(" ", "!! ") if kind == 1 else prose(rng, n).replace(" ", "### ")


def test_scores_tell_unseen_junk_from_prose(spark):
    rng = random.Random(3)
    rows = [((prose if k % 3 else junk)(rng, rng.choice([8, 60, 900])), int(k % 3 > 0)) for k in range(900)]
    frame = with_statistics(spark.createDataFrame(rows + [("x", None), (None, 1)], "text string, quality int"))
    model = train_quality(frame.repartition(5))
    test = [((prose if k % 2 else junk)(rng, rng.choice([8, 60, 900])), k % 2) for k in range(200)] + [("", 2), (None, 2), ("?", 2), (prose(rng, 60_000), 1)]
    scored = score_quality(with_statistics(spark.createDataFrame([(*r, "old", 5) for r in test], "text string, good int, score string, stats int")), model).collect()
    assert len(scored) == len(test) and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.3) == r.good for r in scored if r.good < 2) >= 195
    odd = [r.score for r in scored if not r.text]
    assert odd[0] == odd[1]


def test_nothing_to_learn_from(spark):
    frame = with_statistics(spark.createDataFrame([("a b", 1), ("c d", 1), ("e", 0)], "text string, quality int"))
    assert train_quality(frame) is None and train_quality(frame.limit(0)) is None
    assert {r.score for r in score_quality(frame, None).collect()} == {0.5}


def test_score_is_the_ratio_of_normal_densities():
    rng = np.random.default_rng(1)
    covariances = [np.cov(rng.normal(size=(3, 40)) * [[1], [2], [0.5]]) for _ in range(2)]
    means, priors = rng.normal(size=(2, 3)), [0.2, 0.8]
    factors = [np.linalg.cholesky(c) for c in covariances]
    offsets = [math.log(p) - math.log(np.diag(f).prod()) for p, f in zip(priors, factors)]
    model = Discriminant(np.zeros(3), np.ones(3), list(means), factors, offsets)
    x = rng.normal(size=3)
    bad, good = (p * math.exp(-0.5 * (x - m) @ np.linalg.inv(c) @ (x - m)) / math.sqrt(np.linalg.det(c)) for p, m, c in zip(priors, means, covariances))
    assert model.score(x[None, :])[0] == pytest.approx(good / (good + bad))


def test_shrinkage_fades_with_the_number_of_rows():
    covariance = np.diag([4.0, 1.0, 1.0])
    off = [abs(shrunk(covariance, n) - covariance).max() for n in (2, 50, 100_000)]
    assert off[0] > off[1] > off[2] and off[2] < 1e-3
    assert np.linalg.cholesky(shrunk(np.zeros((3, 3)), 5)).shape == (3, 3)


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    rng = random.Random(8)
    texts = [prose(rng, 50), None, "", "one", "a a a b", prose(rng, 40_000), "é ü\n\n1"]
    together = text_statistics(pa.array(texts))
    for text, stats in zip(texts, together):
        assert text_statistics(pa.array([text], pa.string()))[0] == pytest.approx(stats)


def test_documents_of_a_folder(spark, sf001):
    rows = quality_of_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id", "left").collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    unseen = [r for r in rows if r.held_out and r.quality is not None]
    assert sum(r.predicted == r.quality for r in unseen) >= 0.95 * len(unseen) > 0
    assert all(r.predicted == (r.score >= 0.3) for r in rows)
    assert spark.range(10).where(in_holdout("id")).count() < 10
