"""Find license notices by diagonal voting.

Every run of words in a document is hashed and joined to the places where the same run stands in a
license template. A notice that was copied lines up: its hits share the difference between document
and template place, its diagonal. Hits are counted per diagonal, diagonals a few words apart are
merged (a word was added or dropped), and a span counts when it covers enough of its template.
Short phrases, such as a license's name, must be covered whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.storage import WorkTables, documents_of
from agrolake.llm.words import ALPHANUMERIC, shingles_of, text_slices, words_of

#: Names that stand for a license by themselves.
PHRASES = [("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]

#: Opening notices of common licenses.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution"),
]

PHRASE_RUN, NOTICE_RUN = 2, 5
COVERAGE = 0.6
#: Diagonals at most so many words apart belong to one span.
SHIFT = 8


def _template_runs(templates: list[tuple[str, str]], width: int, phrase: bool) -> list[tuple]:
    rows = []
    for label, text in templates:
        for _, data, offsets in text_slices(pa.array([text])):
            words = words_of(data, offsets, ALPHANUMERIC)
            if len(words.hashes) < width:
                raise ValueError(f"a template needs {width} words or more: {text}")
            runs = shingles_of(words, width)[0].view(np.int64)
            rows += [(int(run), label, text, at, len(runs), len(words.hashes), phrase) for at, run in enumerate(runs)]
    return rows


def _word_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    counts = [np.diff(words_of(data, offsets, ALPHANUMERIC).first) for _, data, offsets in text_slices(batch.column("text"))]
    return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("same"), pa.array(np.concatenate(counts))],
                                      ["id", "same", "n_words"])


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rolling runs of both widths, one row per document and width."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            words, count = words_of(data, offsets, ALPHANUMERIC), len(offsets) - 1
            for width in (PHRASE_RUN, NOTICE_RUN):
                runs, first = shingles_of(words, width)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(row, count), batch.column("same").slice(row, count),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(runs.view(np.int64)))],
                    ["id", "same", "runs"])


def license_spans(spark: SparkSession, docs: DataFrame, phrases: list[tuple[str, str]] | None = None,
                  notices: list[tuple[str, str]] | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Each document with the license texts in it: ``id``, ``n_words`` and ``spans``.

    A span has ``first`` and ``last`` word (from 0), ``label``, ``phrase`` (a name in full, not a notice) and ``score``, the
    share of the template that it covers. Words are runs of letters and digits, with A-Z read as a-z. Null and
    empty texts have no words. Rows without an id are left out, repeated ones get their spans each.
    ``phrases`` and ``notices`` are (label, text) pairs; they replace the built-in ones.
    """
    work = WorkTables(spark, "licenses")
    docs = documents_of(docs, id_column, text_column).withColumn("same", F.xxhash64("text"))
    rows = _template_runs(PHRASES if phrases is None else phrases, PHRASE_RUN, True)
    rows += _template_runs(NOTICES if notices is None else notices, NOTICE_RUN, False)
    templates = spark.createDataFrame(
        rows, "run long, label string, template string, place int, runs int, size int, phrase boolean")


    hits = (docs.mapInArrow(_word_runs, "id long, same long, runs array<long>")
            .select("id", "same", F.posexplode("runs").alias("at", "run")).join(F.broadcast(templates), "run"))
    lines = (hits.groupBy("id", "same", "label", "template", "phrase", "runs", "size", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.size(F.collect_set("place")).alias("votes"), F.min("at").alias("first"),
                  (F.max("at") + F.col("size") - F.col("runs")).alias("last")))
    lines = work.keep(lines.where("NOT phrase OR votes = runs"), "diagonals")
    order = Window.partitionBy("id", "same", "template").orderBy("first", "diagonal")
    far = ((F.col("first") - F.lag("last").over(order) > SHIFT)
           | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > SHIFT))
    spans = (lines.withColumn("opens", F.when(F.col("phrase") | F.coalesce(far, F.lit(True)), 1).otherwise(0))
             .withColumn("span", F.sum("opens").over(order))
             .groupBy("id", "same", "template", "span").agg(
                 F.min("first").alias("first"), F.max("last").alias("last"), F.first("label").alias("label"),
                 F.first("phrase").alias("phrase"),
                 F.least(F.sum("votes") / F.first("runs"), F.lit(1.0)).alias("score"))
             .where(F.col("score") >= COVERAGE).groupBy("id", "same")
             .agg(F.array_sort(F.collect_list(F.struct("first", "last", "label", "phrase", "score"))).alias("spans")))
    counts = docs.mapInArrow(lambda batches: map(_word_counts, batches), "id long, same long, n_words long")
    return counts.join(spans, ["id", "same"], "left").select(
        "id", "n_words", F.coalesce("spans", F.expr("array()")).alias("spans"))
