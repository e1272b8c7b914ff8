"""Web sources read by the executors: one request per row, failures as rows.

Requests run inside ``mapInPandas`` tasks, so concurrency is bounded by the
number of partitions the caller asks for, and the driver never holds the
answers. A task may run twice (a lost executor, a speculative copy), so
answers should be landed once before anything reuses them. The default
fetcher uses ``urllib``, which also reads ``file://`` URLs.
"""

from __future__ import annotations

import csv
import io
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.session import ship_package

Fetch = Callable[[str], tuple[int, str | None]]

#: Answers a table of requests: adds ``status`` and ``body``, null where there is no answer.
Ask = Callable[[DataFrame], DataFrame]

#: Requests that one task sends, one after another, unless told otherwise.
TASK_REQUESTS = 50


def fetch_url(url: str, timeout: float = 30.0, retries: int = 3,
              backoff: float = 1.0) -> tuple[int, str | None]:
    """GET ``url``; returns (status, body). Errors become a status, never an exception."""
    last = (599, None)
    for attempt in range(retries):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                return status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            last = (err.code, None)
            if err.code < 500:
                return last
        except (urllib.error.URLError, OSError):
            last = (404, None) if url.startswith("file:") else (599, None)
            if url.startswith("file:"):
                return last
        time.sleep(backoff * (2 ** attempt))
    return last


def rest_lookup(df: DataFrame, url_col: str, fetch: Fetch | None = None,
                partitions: int | None = None) -> DataFrame:
    """One request per distinct input row; each row comes back with status and body.

    Without ``partitions`` the number of tasks follows from the number of requests.
    """
    fetch = fetch or fetch_url
    ship_package(df.sparkSession)
    requests = df.distinct()
    requests = requests.repartition(partitions or -(-requests.count() // TASK_REQUESTS) or 1)
    schema = T.StructType(requests.schema.fields + [
        T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())])

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = [fetch(u) if u is not None else (400, None) for u in pdf[url_col]]
            out = pdf.copy()
            out["status"] = [a[0] for a in answers]
            out["body"] = [a[1] for a in answers]
            yield out

    return requests.mapInPandas(call, schema)


def recorded_answers(tries: DataFrame) -> Ask:
    """Answer requests from a log of earlier tries (``url``, ``status``, ``fetched_at``, ``body``).

    The answer is the body of the latest try with status 200 (ties: the first body in code-point order). The status is that
    of the answer or, without one, of the last try. Requests that were never tried have neither.
    """
    def ask(requests: DataFrame) -> DataFrame:
        answered = (F.col("status") == 200) & F.col("body").isNotNull()
        latest = F.min(F.when(answered, F.struct((-F.unix_micros("fetched_at")).alias("age"), "body")))["body"]
        last = F.max(F.struct("fetched_at", "status"))["status"]
        found = (tries.join(requests.select("url").distinct(), "url", "left_semi").groupBy("url")
                 .agg(latest.alias("body"), last.alias("last")))
        return requests.join(found.select("url", F.when(F.col("body").isNotNull(), 200).otherwise(F.col("last")).alias("status"),
                                          "body"), "url", "left").select(*requests.columns, "status", "body")
    return ask


def csv_lines(bodies: DataFrame, columns: list[str], body_col: str = "body") -> DataFrame:
    """The lines below the header of each CSV body, as text columns beside the other columns.

    Fields may be quoted, with quotes inside doubled; an empty field is null. Empty lines are skipped. ``malformed`` holds a
    line whole if it doesn't have exactly the given columns, and ``line`` its number, the header being 0.
    """
    kept = [c for c in bodies.columns if c != body_col]
    lines = bodies.select(*kept, F.posexplode(F.split(body_col, "\\r?\\n")).alias("line", "text")).where("line > 0 AND text != ''")
    schema = ", ".join(f"{c} string" for c in [*columns, "malformed"])
    options = {"escape": '"', "nullValue": "", "emptyValue": "", "columnNameOfCorruptRecord": "malformed"}
    return lines.select(*kept, "line", F.inline(F.array(F.from_csv("text", F.lit(schema), options))))


def open_url(url: str, timeout: float = 60.0) -> io.TextIOBase:
    """A text stream of a URL's body (``http``, ``https`` or ``file``)."""
    resp = urllib.request.urlopen(url, timeout=timeout)
    return io.TextIOWrapper(resp, encoding="utf-8", newline="")


def scan_http_csv(urls: DataFrame, url_col: str, columns: list[str], header: bool = True,
                  opener: Callable[[str], io.TextIOBase] | None = None,
                  partitions: int | None = None, chunk_rows: int = 50_000,
                  retries: int = 3, backoff: float = 1.0) -> DataFrame:
    """Fetch each listed CSV file and return its lines as rows of text columns.

    Every value stays text, in the declared column order; an unquoted empty
    field is NULL and a quoted empty field the empty string. Each file is
    read as a stream and handed on in chunks of ``chunk_rows``, so a large
    file never sits whole in a task's memory. ``field_count`` is the number of
    fields a line came with; where it isn't the number of columns, the line was
    cut or padded. A file that still can't be opened after ``retries`` tries fails
    the job, so that no day of prices is missing unnoticed. Without ``partitions`` the
    number of tasks follows from the number of files.
    """
    opener = opener or open_url
    ship_package(urls.sparkSession)
    files = urls.select(url_col).distinct()
    if not partitions:
        listed = files.count()
        partitions = max(min(listed, 2 * urls.sparkSession.sparkContext.defaultParallelism), -(-listed // TASK_REQUESTS), 1)
    files = files.repartition(partitions)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField("field_count", T.IntegerType()),
                             T.StructField("source_url", T.StringType())])
    width = len(columns)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch[url_col].to_pylist():
                with _opened(opener, url, retries, backoff) as stream:
                    reader = csv.reader(stream, quoting=csv.QUOTE_NOTNULL, doublequote=True)
                    if header:
                        next(reader, None)
                    chunk = []
                    for row in reader:
                        chunk.append([*(row + [None] * width)[:width], len(row)])
                        if len(chunk) >= chunk_rows:
                            yield _lines(chunk, columns, url)
                            chunk = []
                    if chunk:
                        yield _lines(chunk, columns, url)

    return files.mapInArrow(parse, schema)


def _opened(opener: Callable[[str], io.TextIOBase], url: str, retries: int,
            backoff: float) -> io.TextIOBase:
    for attempt in range(retries):
        try:
            return opener(url)
        except OSError as error:
            if attempt + 1 == retries:
                raise OSError(f"cannot read {url}") from error
        time.sleep(backoff * 2 ** attempt)
    raise ValueError("at least one try is needed")


def _lines(rows: list[list], columns: list[str], url: str) -> pa.RecordBatch:
    *values, counts = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [*[pa.array(v, pa.string()) for v in values], pa.array(counts, pa.int32()), pa.array([url] * len(rows), pa.string())],
        names=[*columns, "field_count", "source_url"])


def json_body(df: DataFrame, body_col: str, schema) -> DataFrame:
    """Parse a JSON body column into nested rows."""
    return df.withColumn(body_col, F.from_json(body_col, schema))
