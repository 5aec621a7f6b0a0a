"""A text corpus made ready for training, stage by stage.

Each stage takes the documents its predecessor kept and returns what it keeps;
``run`` writes every stage's documents to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.decontamination import benchmark_leaks
from sensorlake.llm.minhash_dedup import near_duplicates
from sensorlake.llm.mixing import mix_to_targets, train_domains
from sensorlake.llm.personal_data import find_personal_data, redact
from sensorlake.llm.toxicity import TOXIC_AT, score_toxicity, train_on_labels
from sensorlake.session import run_folder
from sensorlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the model learns from the labelled ones among them."""
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < TOXIC_AT).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of each repeated id.

    Rows without an id cannot be named in a group and stay.
    """
    groups = near_duplicates(docs)
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 AND doc_id IS NOT NULL").select("doc_id")
    dropped = groups.where("NOT kept").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(*once.columns).dropDuplicates(["doc_id"])).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    leaks = benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, with personal data replaced by its kind."""
    found = find_personal_data(docs, spans_col="_spans").withColumn("text", redact(F.col("text"), F.col("_spans")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, with the rate at which it enters the mix."""
    return mix_to_targets(docs, train_domains(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
