"""Parsing, ordering and ingestion on inputs that are awkward on purpose; all rows are made up for the tests."""

from __future__ import annotations

import csv
import html
import time

import pytest
from pyspark.sql import functions as F

from sparkmine.functions.html import decode_entities
from sparkmine.operators.ordering import backfill
from sparkmine.sources.text_tables import read_baskets


def test_basket_fields_match_csv_reader(spark):
    lines = [",a,b", ",", "a,,b,", '" Tea ",x', '"salt, coarse","say ""hi"""', "plain", " a , b ", '"' + "x" * 100_000 + '",y']
    baskets = read_baskets(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    assert {r.basket_id: r["items"] for r in baskets.collect()} == {
        i: [f.strip() for f in next(csv.reader([line]))] for i, line in enumerate(lines)}


def test_entities_match_html_module(spark):
    texts = ["ma&ntilde;ana &amp;lt; &#233;&#xE9;", "&#1114112; &#xD800; &#99999999999999999999;", "&unknownname; & x", "no entity", "&#128512;&hearts;"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(decode_entities(F.col("t"))).collect()]
    assert got == [html.unescape(t) for t in texts]


def test_backfill_is_linear(spark):
    rows = spark.range(300_000).selectExpr("id", "CASE WHEN id % 1000 = 999 THEN id END AS v")
    began = time.time()
    filled = backfill(rows, "v", "id", n_buckets=2)
    assert filled.where("v <> id - id % 1000 + 999 OR v IS NULL").count() == 0
    assert time.time() - began < 60
