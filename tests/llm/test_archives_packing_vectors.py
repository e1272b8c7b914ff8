"""Round trips of archives, packing against its rules, and neighbours against brute force."""

from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from agrolake.llm import nearest
from agrolake.llm.nearest import nearest_neighbours
from agrolake.llm.packing import best_fit, pack_documents, plan_sequences
from agrolake.llm.tokens import default_tokenizer
from agrolake.llm.warc import read_archives, write_archives


def test_archives_round_trip_and_repeat_byte_for_byte(spark):
    pages = [(i, None if i == 3 else f"https://a.example/é {i}\n", None if i == 5 else f"<p>{i % 7}é\r\n\r\n</p>" * (i + 1 if i % 2 else 3))
             for i in range(40)] + [(50, "u", ""), (None, "u", "lost")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    first, again = [write_archives(spark, table, file_bytes=2000) for table in (frame, frame.repartition(5))]
    assert [(r.file, r.digest) for r in first.orderBy("file").collect()] == [(r.file, r.digest) for r in again.orderBy("file").collect()]
    assert first.count() > 2
    rows = {r.page_id: r for r in read_archives(spark, first).collect()}
    holders = {}
    for page, _, html in pages[:-1]:
        holder = holders.setdefault(html or "", page)
        row = rows[page]
        assert (row.refers_to, row.payload_bytes) == (None if holder == page else holder, len((html or "").encode()))
        assert (row.payload is None) == (holder != page) and (row.payload is None or row.payload.decode() == (html or ""))
    assert len(rows) == 41
    assert write_archives(spark, frame.where("page_id < 0")).count() == 0


def test_repeated_pages_and_short_payloads_keep_all_their_records(spark):
    pages = [(i // 3, f"u{i % 2}", "same" * 50 if i % 5 else "tiny") for i in range(60)] * 2
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = read_archives(spark, write_archives(spark, frame, file_bytes=1500, least_revisit=10)).collect()
    assert Counter((r.page_id, r.url, r.payload_bytes) for r in rows) == Counter((i, u, len(h)) for i, u, h in pages)
    assert [(r.page_id, r.refers_to) for r in rows if r.payload_bytes == 200 and r.kind == "response"] == [(0, None)]
    assert all((r.kind, r.payload) == ("response", b"tiny") for r in rows if r.payload_bytes == 4)


def test_packing_holds_every_token_once(spark):
    texts = [None, "", "a", "word " * 3000, "é" * 700, " " * 60_000 + "x", "<|endoftext|>",
             " a <|endoftext|>  b<|endoftext|><|endoftext|>" + " " * 60_000 + "<|endoftext|>"] + [f"text {i} " * (i % 90) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(spark, docs, default_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.id].append(row)
        sequences[row.sequence].append(row)
    for i, text in enumerate(texts):
        parts = sorted(pieces[i], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(p.tokens for p in parts), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(p.length == 1024 for p in parts[1:]) and [p.piece for p in parts] == list(range(len(parts)))
    for parts in sequences.values():
        at = 0
        for part in sorted(parts, key=lambda r: r.offset):
            assert part.offset == at
            at += part.length
        assert at <= 1024
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 1024 + 1


def test_plans_cover_the_histogram_and_beat_best_fit():
    rng = np.random.default_rng(3)
    histogram = Counter(rng.integers(200, 600, 20_000).tolist())
    plans = plan_sequences(histogram, 1024), best_fit(histogram, 1024)
    for plan in plans:
        held = Counter()
        for lengths, times in plan:
            assert sum(length * count for length, count in lengths.items()) <= 1024
            held.update({length: count * times for length, count in lengths.items()})
        assert held == histogram
    assert sum(n for _, n in plans[0]) < sum(n for _, n in plans[1])
    assert plan_sequences({}, 1024) == []


def test_neighbours_equal_brute_force_where_all_lists_are_near(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)).astype("f4")
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in nearest_neighbours(spark, table, table.where("vec_id % 50 = 0 OR vec_id > 8999")).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.id)
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = [len(set(found[q]) & set(np.lexsort((np.arange(3000), -exact[q].round(9)))[:20].tolist())) for q in range(0, 3000, 50)]
    assert set(found) == set(range(0, 3000, 50)) and sum(hits) >= 0.95 * 20 * len(hits)
    copies = [i for i in found[100] if 100 <= i < 160]
    assert copies == list(range(101, 101 + len(copies))) and copies


def test_repeated_rows_take_no_places_of_other_neighbours(spark):
    vectors = np.random.default_rng(5).normal(size=(60, 8)).astype("f4")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] * 30, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in nearest_neighbours(spark, table, table.where("vec_id < 5")).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.id)
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    assert found == {q: np.argsort(-exact[q])[:20].tolist() for q in range(5)}


def test_queries_in_small_lists_read_further_ones(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_SIZE", 16)
    groups = [0] * 1100 + [1] * 1100 + [2] * 5
    table = spark.createDataFrame([(i, np.eye(4)[g].tolist()) for i, g in enumerate(groups)], "vec_id long, embedding array<float>")
    found = [r.id for r in nearest_neighbours(spark, table, table.where("vec_id = 2200")).orderBy("rank").collect()]
    assert found == [2201, 2202, 2203, 2204, *range(16)]
