"""Models fitted on bounded samples of labelled rows."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label (all rows of a smaller one).

    A hash of the whole row decides, so the sample is the same in every run
    and on every partitioning, and only the rows picked leave the tasks.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return rows
    scale = 1 << 30
    bound = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(scale, scale * per_label // n))))
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(scale)) < F.element_at(bound, F.col(label_col)))


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], object]) -> object:
    """What ``fit`` makes of a bounded sample, or None if the sample is empty.

    One task reads the sample and fits; only the model comes back, so the
    driver never holds the sample or what training needs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if len(batch)]
        if filled:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(pa.Table.from_batches(filled)))], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0].model) if found else None
