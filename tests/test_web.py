"""Runs that fetch from the web, against plain Python over the recorded answers and on small made-up ones."""

import csv
import datetime as dt
import re
from collections import Counter, defaultdict

from agrolake.operators import runlog
from agrolake.plans import web
from agrolake.plans.loads import Lakehouse
from agrolake.schemas import BRONZE_SCHEMA, BRONZE_TEXT_COLUMNS, RUN_LOG_SCHEMA
from agrolake.session import new_work_dir
from agrolake.sources.http import csv_lines, recorded_answers
from tests.oracle import assert_same, duck

TRIES = "url string, status int, fetched_at timestamp, body string"
HEADER = ",".join(BRONZE_TEXT_COLUMNS)


def at(minute):
    return dt.datetime(2025, 6, 1, 0, minute)


def price_file(day, part=0):
    return f"https://prices.example/{part}/prices_{day:%m%d%Y}.csv"


def test_landed_rows_equal_the_recorded_files(spark, odd_dir):
    best, files = {}, set()
    for row in spark.read.parquet(f"{odd_dir}/web_answers.parquet").collect():
        if re.search(r"/prices_\d{8}\.csv$", row.url):
            files.add(row.url)
            if row.status == 200 and row.body is not None:
                old = best.get(row.url)
                if not old or (row.fetched_at, old[1]) > (old[0], row.body):
                    best[row.url] = (row.fetched_at, row.body)
    logged = {row.processed_file_table_date for row in runlog.completed(
        spark.read.parquet(f"{odd_dir}/run_log.parquet"), runlog.INGEST_PROCESS).collect()}
    days = defaultdict(list)
    for url in files:
        days[dt.datetime.strptime(url[-12:-4], "%m%d%Y").date()].append(url)
    expected = Counter()
    for day, urls in days.items():
        if day not in logged and day >= dt.date(2023, 1, 1) and all(url in best for url in urls):
            for url in urls:
                for line in best[url][1].split("\n")[1:]:
                    fields = next(csv.reader([line]), [])
                    if len(fields) == 12:
                        expected[tuple(field or None for field in fields)] += 1
    landed = web.land_web_price_files(spark, odd_dir)
    assert landed.columns == BRONZE_SCHEMA.fieldNames()
    assert Counter(tuple(row)[:12] for row in landed.collect()) == expected and expected


def test_a_day_lands_once_all_its_files_arrived(spark):
    """The price files are made up for the test."""
    one, two, three = (dt.date(2025, 6, day) for day in (1, 2, 3))
    line = "01/06/2025,1,S,M,G,P,V,O,1,2,3,4"
    body = f'{HEADER}\n{line}\n\n{line},extra\n01/06/2025,2,"S, ""x""",M,G,P,,"",1,2,3,\nshort'
    tries = [(price_file(one), 200, at(1), "old"), (price_file(one), 200, at(2), body), (price_file(one), 500, at(3), "down"),
             (price_file(two), 200, at(1), f"{HEADER}\n{line}"), (price_file(two, 1), 404, at(1), "none"),
             (price_file(three), 200, at(1), HEADER), (f"{price_file(three)}?x", 200, at(1), line)]
    run = web.PriceFileRun(Lakehouse(spark, new_work_dir(spark, "web-test")))
    run.lake.seed_log(spark.createDataFrame([], RUN_LOG_SCHEMA))

    def fetch(rows):
        log = spark.createDataFrame(rows, TRIES)
        asked = []
        run.run(log.select("url"), lambda requests: asked.extend(r.url for r in requests.collect()) or recorded_answers(log)(requests))
        days = {r.processed_file_table_date for r in run.lake.read_log().collect()}
        return set(asked), days, sorted((r.row_id, r.state_name, r.variety, r.origin, r.modal_price) for r in run.read().collect())

    first = [("1", "S", "V", "O", "4"), ("2", 'S, "x"', None, None, None)]
    assert fetch(tries) == ({tries[i][0] for i in (0, 3, 4, 5)}, {one, three}, first)
    assert [(r.url, r.last_status) for r in spark.read.parquet(run.unanswered).collect()] == [(price_file(two, 1), 404)]
    assert sorted((r.line, r.text) for r in spark.read.parquet(run.malformed).collect()) == [(3, f"{line},extra"), (5, "short")]
    assert fetch(tries) == ({tries[3][0], tries[4][0]}, {one, three}, first)
    tries.append((price_file(two, 1), 200, at(9), HEADER))
    later = fetch(tries)
    assert later[1:] == ({one, two, three}, sorted([first[0], *first]))
    assert fetch(tries) == (set(), *later[1:]) and run.lake.read_log().count() == 3


def test_csv_lines_keep_text_as_sent(spark):
    bodies = spark.createDataFrame([(1, 'a,b\r\n x ,"1,200"\r\n"q""",\n'), (2, None), (3, "")], "id int, body string")
    assert [tuple(r) for r in csv_lines(bodies, ["a", "b"]).collect()] == [(1, 1, " x ", "1,200", None), (1, 2, 'q"', None, None)]


def test_features_from_the_services_equal_the_reference_sql(spark, odd_dir):
    assert_same(web.enrichment_from_web(spark, odd_dir), duck(odd_dir), web.ENRICHMENT_FROM_WEB_SQL)


def test_only_unanswered_requests_are_sent_again(spark):
    """The answers are made up for the test."""
    ledger = web.RequestLedger(spark, f"{new_work_dir(spark, 'ledger')}/answers")
    requests = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "url string")
    sent = []

    def ask_of(rows):
        answers = recorded_answers(spark.createDataFrame(rows, TRIES))

        def ask(missing):
            sent.append({r.url for r in missing.collect()})
            return answers(missing)
        return ask
    ledger.ask(requests, ask_of([("a", 200, at(1), "A"), ("b", 503, at(1), "down")]))
    assert {(r.url, r.last_status) for r in ledger.unanswered().collect()} == {("b", 503), ("c", None)}
    ledger.ask(requests, ask_of([("a", 200, at(1), "other"), ("b", 200, at(2), "B"), ("b", 200, at(2), "Z"), ("c", 404, at(2), None)]))
    ledger.ask(requests, ask_of([("c", 200, at(3), "C")]))
    ledger.ask(requests, ask_of([("c", 200, at(3), "C")]))
    assert sent == [{"a", "b", "c"}, {"b", "c"}, {"c"}, set()]
    assert {tuple(r) for r in ledger.answers().collect()} == {("a", "A"), ("b", "B"), ("c", "C")}
    assert ledger.unanswered().count() == 0
