"""Find credentials and tell live ones from copied examples by who holds them.

A key from a tutorial turns up with many owners, a leaked one with a single owner. So the hashes of all
candidate values are counted over the whole corpus by distinct repositories and owners. Besides
the usual patterns, any long token that looks generated is a candidate; it is reported only if its value
belongs to few owners. A key that leaked once is a finding like any other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.spans import replaced
from agrolake.llm.storage import WorkTables

#: A value held by at least so many owners is a public example.
EXAMPLE_OWNERS = 3
#: Of random keys of 24 letters and digits, 99.8 % have so many changes in some stretch.
STRETCH, CHANGES = 20, 7

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
_KINDS = np.array([1 if c.isdigit() else 2 if c.islower() else 3 if c.isupper() else 0 for c in map(chr, range(128))])
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.binary())])


def _generated(value: str) -> bool:
    """Whether a token looks like a generated key rather than a path or joined words.

    Keys mix digits with both cases and repeat few characters. Within some ``STRETCH`` characters they also
    change between digits, small and capital letters at least ``CHANGES`` times, which words seldom do.
    """
    codes = np.frombuffer(value.encode(), np.uint8)
    counts = np.unique(codes, return_counts=True)[1] / len(value)
    if not (any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value)
            and float(-(counts * np.log2(counts)).sum()) >= 3.5):
        return False
    kinds = _KINDS[codes]
    changes = np.cumsum(np.concatenate(([0], (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0))))
    return int((changes[STRETCH - 1:] - changes[:1 - STRETCH]).max()) >= CHANGES


def find_candidates(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and secret value of each candidate; the kinds are assign, access, hex and key."""
    found = [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    covered = [(start, end) for _, start, end, _ in found]
    return found + [("key", *m.span(), m[0]) for m in _TOKEN.finditer(text)
                    if _generated(m[0]) and not any(a < m.end() and m.start() < b for a, b in covered)]


def find_secrets(spark: SparkSession, docs: DataFrame, owner: Column | str = "source",
                 repository: Column | str = "doc_id", id_column: str = "doc_id", text_column: str = "text",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Each document with the credentials in it: ``id`` and ``findings``, by start, then kind.

    A finding has ``kind``, ``start`` and ``end`` in characters, ``value`` (a hash of the secret), the numbers of
    ``repositories`` and ``owners`` that hold it, and ``live``, false for widely copied values.
    Null texts are empty and a null owner counts as one owner. Rows without an id are left out; of
    rows with the same id, each brings its own findings.
    """
    return _findings(spark, docs, owner, repository, id_column, text_column, example_owners).select("id", "findings")


def _findings(spark: SparkSession, docs: DataFrame, owner: Column | str = "source", repository: Column | str = "doc_id",
              id_column: str = "doc_id", text_column: str = "text", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``find_secrets`` with ``text_hash``, which tells rows with the same id apart."""
    work = WorkTables(spark, "secrets")
    named = {name: F.col(value) if isinstance(value, str) else value
             for name, value in (("owner", owner), ("repository", repository))}
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in named.items()]).where("id IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(kind, start, end, hashlib.blake2b(value.encode(), digest_size=12).digest())
                      for kind, start, end, value in find_candidates(text.as_py())] for text in batch.column("text")]
            spans = pa.array([[dict(zip(("kind", "start", "end", "value"), one)) for one in row] for row in found],
                             pa.list_(_SPAN))
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "text_hash", "owner", "repository"]).columns, spans],
                                             ["id", "text_hash", "owner", "repository", "spans"])
    span = "struct<kind: string, start: long, end: long, value: binary>"
    scanned = work.keep(rows.mapInArrow(
        scan, f"id long, text_hash long, owner string, repository string, spans array<{span}>").withColumn("row", F.expr("uuid()")), "scanned")
    spans = scanned.where("size(spans) > 0").select("id", "row", "owner", "repository", F.inline("spans"))
    held = (spans.groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
            .groupBy("value", "owner").agg(F.count("*").alias("repositories"), F.sum("n").alias("n"))
            .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    held = work.keep(held, "held")
    live = F.col("owners") < example_owners
    order = F.array_position(F.array(*map(F.lit, ("assign", "access", "hex", "key"))), F.col("kind")).alias("order")
    findings = (spans.join(held, "value").withColumn("live", live)
                .where("kind != 'key' OR live")
                .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                    "start", order, "kind", "end", "value", "repositories", "owners", "live"))).alias("findings")))
    return scanned.select("id", "text_hash", "row").join(findings, "row", "left").select(
        "id", "text_hash", F.coalesce("findings", F.expr("array()")).alias("findings"))


def redact_secrets(spark: SparkSession, docs: DataFrame, mark: str = "[secret]", id_column: str = "doc_id",
                   text_column: str = "text", **options) -> DataFrame:
    """Replace live credentials in the texts, keeping all rows and columns.

    Overlapping findings are replaced together. Public examples stay as they are, and so do null texts.
    Rows with the same id are told apart by their texts.
    """
    work = WorkTables(spark, "redaction")
    spans = _findings(spark, docs, id_column=id_column, text_column=text_column, **options)
    spans = work.keep(spans.select("id", "text_hash", F.explode("findings").alias("f")).where("f.live")
                      .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("f.start", "f.end"))).alias("cuts")), "live")
    redacted, cuts = "__redacted", "__cuts"
    joined = docs.join(spans.select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("cuts").alias(cuts)),
                       (F.col(id_column).cast("long") == F.col("__id")) & (F.xxhash64(text_column) == F.col("__hash")), "left")
    text = F.col(text_column)
    return joined.withColumn(redacted, F.when(F.col(cuts).isNull() | text.isNull(), text).otherwise(replaced(text, F.col(cuts), lambda span: F.lit(mark)))).select(
        *[F.col(redacted).alias(c) if c == text_column else F.col(c) for c in docs.columns])
