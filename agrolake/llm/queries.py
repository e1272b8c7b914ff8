"""Corpus jobs over a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.decontamination import benchmark_leaks
from agrolake.llm.jaccard_join import ngram_jaccard_groups
from agrolake.llm.licenses import license_spans
from agrolake.llm.mixing import cycled_weights, mix_sources
from agrolake.llm.nearest import nearest_neighbours
from agrolake.llm.packing import pack_documents
from agrolake.llm.paragraphs import repeated_paragraphs
from agrolake.llm.privacy import KINDS, sanitise_documents
from agrolake.llm.secrets import find_secrets
from agrolake.llm.tokens import default_tokenizer
from agrolake.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from agrolake.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its shingle count and the smallest document it is linked to."""
    groups = ngram_jaccard_groups(spark, _table(spark, data_dir, "documents"))
    return groups.selectExpr("id AS doc_id", "n_shingles", "component AS component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = pack_documents(spark, _table(spark, data_dir, "documents"), default_tokenizer())
    return packed.selectExpr("id AS doc_id", "int(piece) AS piece", "start", "length", "crc32(tokens) AS ids_crc32",
                             "sequence AS sequence_id", "offset")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fourth of ids whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of being toxic, learned from the labels that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = train_toxicity(spark, docs, _table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(spark, docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its credentials; a document counts as a repository, its source as the owner."""
    found = find_secrets(spark, _table(spark, data_dir, "documents"))
    joined = "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"
    return found.selectExpr(
        "id AS doc_id", *[f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}" for kind in ("assign", "access", "hex")],
        f"sha2({joined.format("filter(findings, f -> f.kind != 'key')")}, 256) AS base_sha256",
        f"{joined.format('findings')} AS spans", "size(filter(findings, f -> f.live)) AS n_live")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    leaks = benchmark_leaks(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's license names and notices, with the places of the names in words."""
    names = "filter(spans, s -> s.phrase)"
    labels = "array_join(array_sort(array_distinct(transform({}, s -> s.label))), ',')"
    return license_spans(spark, _table(spark, data_dir, "documents")).selectExpr(
        "id AS doc_id", "n_words", f"bigint(size({names})) AS n_base",
        f"bigint(array_min(transform({names}, s -> s.first))) AS first_word",
        f"bigint(array_max(transform({names}, s -> s.first))) AS last_word",
        f"{labels.format(names)} AS base_labels", f"{labels.format('spans')} AS labels",
        "coalesce(array_max(transform(spans, s -> s.score)), 0D) AS score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    pages = read_archives(spark, write_archives(spark, _table(spark, data_dir, "pages")))
    return pages.selectExpr("page_id", "payload_bytes", "payload_digest", "kind AS record_type", "refers_to")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(spark, vectors, vectors.where("vec_id % 20 = 0")).withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs that repeat across documents, and which copy to keep."""
    found = repeated_paragraphs(spark, _table(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "component": "first_doc_id"})


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or words that disclose it."""
    found = sanitise_documents(spark, _table(spark, data_dir, "documents"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(spans, s -> s.kind NOT IN ('general', 'removed'))"
    return found.selectExpr(
        "id AS doc_id", *[f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}" for kind in KINDS],
        f"sha2({joined.format(base)}, 256) AS base_sha256", f"{joined.format('spans')} AS spans")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's share in a mix of one and a half times all words, weighted by source."""
    docs = _table(spark, data_dir, "documents")
    weights = cycled_weights(docs, cycle=(3, 1, 2), tilts=(-0.5, 0.5, 0.0))
    mixture = mix_sources(spark, docs, weights, share=1.5, most=2.0)
    return mixture.groupBy(F.col("id").alias("doc_id"), "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.min("position").alias("first_position"))
