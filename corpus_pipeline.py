"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each is called with the session, the documents that its
predecessor left and the data folder. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.decontamination import benchmark_leaks
from agrolake.llm.jaccard_join import ngram_jaccard_groups
from agrolake.llm.packing import pack_documents
from agrolake.llm.queries import held_out
from agrolake.llm.secrets import redact_secrets
from agrolake.llm.storage import WorkTables
from agrolake.llm.tokens import default_tokenizer
from agrolake.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, learned from labels that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scores = score_toxicity(spark, docs, train_toxicity(spark, docs, labels))
    return _without(docs, scores.where(F.col("score") >= THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows with the same id and text, one stays. Only rows whose id repeats are compared for that.
    """
    kept = _without(docs, ngram_jaccard_groups(spark, docs).where("id != component"))
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, benchmark_leaks(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live credentials replaced and the character counts to match."""
    return redact_secrets(spark, docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens, with its token ids."""
    return pack_documents(spark, docs, default_tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("benchmark leaks", drop_benchmark_leaks), ("secrets", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one starts."""
    docs, work = spark.read.parquet(f"{data_dir}/documents.parquet"), WorkTables(spark, "corpus")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
