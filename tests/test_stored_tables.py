"""Current rows, delivered files, influence and monthly trends against plain Python."""

from __future__ import annotations

import csv
import datetime
import gzip
import json
import random

import numpy as np
import pandas as pd
import pytest

from sparkmine.operators import graph
from sparkmine.plans import airline
from sparkmine.sources.deliveries import read_deliveries

RATINGS = "movie_id long, customer_id long, rating int, rated_on date, file_name string, line_no long"


def test_texts_of_delivered_files_are_unchanged(spark, tmp_path):
    # Invented texts with everything that a careless reader changes.
    texts = ['say "hi", twice', "a\\b\\", "two\nlines\r\nand \"three\"", "  spaces  ", "NULL", "NA", "null", "😀 é", '"', "'", ",", "#x", "\\N", None, "-", '""']
    plain = [t if t is None else t.replace("\n", " ").replace("\r", " ").replace("\t", " ") for t in texts]
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows([["id", "text"], *([i, t] for i, t in enumerate(texts))])
    (tmp_path / "b.tsv").write_text("".join(f"{i}\t{'' if t is None else t}\n" for i, t in [("id", "text"), *enumerate(plain)]), encoding="utf-8")
    with gzip.open(tmp_path / "c.json.gz", "wt", encoding="utf-8") as out:
        out.writelines(json.dumps({"id": i, "text": t}) + "\n" for i, t in enumerate([*texts, ""]))
    paths = {kind: str(tmp_path / name) for kind, name in (("csv", "a.csv"), ("tsv", "b.tsv"), ("json", "c.json.gz"))}
    got = {(r.source_format, r.id): r.text for r in read_deliveries(spark, paths, "id long, text string").collect()}
    assert got == {(kind, i): t for kind, own in (("csv", texts), ("tsv", plain), ("json", [*texts, ""])) for i, t in enumerate(own)}


def test_influence_is_within_a_thousandth_of_the_exact_solution(spark):
    chosen, n = random.Random(9), 60
    edges = [(a, chosen.choice([0, 1, chosen.randrange(n)])) for a in range(n - 8) for _ in range(chosen.randint(0, 6))]
    links = {a: {b for x, b in edges if x == a and b != a} for a in range(n)}
    step = np.zeros((n, n))
    for a, own in links.items():
        step[:, a] = [(b in own) / len(own) if own else 1 / n for b in range(n)]
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    nodes = spark.createDataFrame([(a,) for a in range(n)] * 2, "user_id long")
    got = {r.user_id: r.score for r in graph.influence(spark.createDataFrame(edges + edges[:9], "user_id long, friend_id long"), nodes).collect()}
    assert len(got) == n and all(got[a] == pytest.approx(exact[a], rel=1e-3) for a in got) and sum(got.values()) == pytest.approx(1)


def test_influence_settles_in_a_few_steps(spark):
    chosen = random.Random(4)
    links = [(a, chosen.randrange(200)) for a in range(200) for _ in range(4)]
    rings = [(a, 300 + (a + 1) % 5) for a in range(300, 305)]
    for edges in (links, rings, links + rings):
        nodes = spark.createDataFrame([(a,) for a, _ in edges], "user_id long")
        got = graph.influence(spark.createDataFrame(edges, "user_id long, friend_id long"), nodes, most_steps=25).collect()
        assert sum(r.score for r in got) == pytest.approx(1)


def test_trend_has_every_month_and_weighs_reviews_alike(spark, sf_small):
    reviews = [r for r in airline.clean_airline_reviews(spark, sf_small).collect() if r.published]
    got = airline.airline_rating_trend(spark, sf_small).collect()

    def month(day: datetime.date) -> int:
        return day.year * 12 + day.month

    def mean(values: list) -> float | None:
        values = [v for v in values if v is not None]
        return pytest.approx(sum(values) / len(values)) if values else None

    for row in got:
        own = [r for r in reviews if r.airline == row.airline]
        now = [r for r in own if month(r.published) == month(row.month)]
        assert row.n_reviews == len(now) and row.avg_rating == mean([r.rating for r in now])
        assert row.avg_rating_12m == mean([r.rating for r in own if 0 <= month(row.month) - month(r.published) < 12])
        assert row.share_recommended == mean([{"yes": 1, "no": 0}.get(r.recommended) for r in now])
    spans = {}
    for r in reviews:
        spans.setdefault(r.airline, []).append(month(r.published))
    assert len(got) == sum(max(own) - min(own) + 1 for own in spans.values())
