"""Service requests with an injected fetch function; answers are made up for the test."""

import io
import json

import pytest
from agrolake.sources.http import scan_http_csv

BASE = "https://places.invalid/search"
WEATHER = "https://weather.invalid/archive"


def test_unreadable_files_fail_and_malformed_lines_are_counted(spark):
    def opener(url):
        if url == "gone":
            raise OSError(url)
        return io.StringIO("a,b\n1,2\n3\n4,5,6\n")
    urls = spark.createDataFrame([("here",), ("gone",)], "url string")
    rows = scan_http_csv(urls.where("url = 'here'"), "url", ["a", "b"], opener=opener).collect()
    assert sorted((r.a, r.b, r.field_count) for r in rows if r.b) == [("1", "2", 2), ("4", "5", 3)]
    assert [(r.a, r.b, r.field_count) for r in rows if not r.b] == [("3", None, 1)]
    with pytest.raises(Exception, match="cannot read gone"):
        scan_http_csv(urls, "url", ["a", "b"], opener=opener, backoff=0).collect()
