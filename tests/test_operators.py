"""Operators on small rows built here, checked against brute force in plain Python."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from sparkmine.functions.html import decode_entities, element_text
from sparkmine.operators import graph, itemsets, models
from sparkmine.plans import airline
from sparkmine.plans.aspects import explode_aspects, summarize_aspect_sentiment
from sparkmine.sources import review_pages as rp
from sparkmine.streaming.star_counts import star_counts


def test_co_friend_pairs_blocks_match_brute_force(spark):
    # Lists with repeats, an empty list and a list longer than the block size.
    rows = [(1, [2, 3, 4, 2]), (2, []), (3, list(range(10, 27))), (4, [5])]
    adj = spark.createDataFrame(rows, "user_id bigint, friend_ids array<bigint>")
    want = Counter()
    for via, fs in rows:
        for i, j in itertools.permutations(range(len(fs)), 2):
            if fs[i] != fs[j]:
                want[(via, fs[i], fs[j])] += 1
    for block in (3, 512):
        got = Counter(tuple(r) for r in graph.co_friend_pairs(adj, block=block).collect())
        assert got == want


def test_mutual_friend_counts_brute_force(spark):
    rows = [(1, [2, 3]), (2, [1, 3, 4]), (3, [1, 2, 4, 5]), (4, [2, 3]), (1, [5]), (6, [])]
    adj = spark.createDataFrame(rows, "user_id bigint, friend_ids array<bigint>")
    lists: dict[int, list[int]] = {}
    for u, fs in rows:
        lists.setdefault(u, []).extend(fs)
    want = Counter()
    for fs in lists.values():
        for a, b in itertools.permutations(fs, 2):
            if a != b:
                want[(a, b)] += 1
    want = {k: v for k, v in want.items() if k[0] in lists and k[1] not in lists[k[0]]}
    got = {(r.user_id, r.candidate_id): r.mutual_friends for r in graph.mutual_friend_counts(adj).collect()}
    assert got == want


def test_itemsets_are_position_combinations(spark):
    rows = [(1, ["a", "b", "a", "c"]), (2, ["x"]), (3, [])]
    baskets = spark.createDataFrame(rows, "basket_id bigint, items array<string>")
    for k in range(0, 5):
        got = sorted((r.basket_id, tuple(r.itemset)) for r in itemsets.itemsets(baskets, k).collect())
        want = sorted((b, c) for b, items in rows for c in itertools.combinations(items, k))
        assert got == want, k


def test_decode_entities_single_pass(spark):
    df = spark.createDataFrame([("a &amp;lt; b",), ("&#233;t&#xE9; &quot;x&quot;",), ("&unknown; &copy;",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(decode_entities(F.col("t"))).collect()]
    assert got == ["a &lt; b", "été \"x\"", "&unknown; ©", None]
    text = [r[0] for r in spark.createDataFrame([("<b>A</b> &amp; <i>B</i>",)], "t string")
            .select(element_text(F.col("t"))).collect()]
    assert text == ["A & B"]


def test_rating_table_last_row_wins_and_empty_map(spark):
    # Made-up review articles for the test.
    table = ('<table class="review-ratings">'
             '<tr><td class="review-rating-header aircraft">Aircraft</td><td class="review-value">A320</td></tr>'
             '<tr><td class="review-rating-header food">Food &amp; Beverages</td>'
             '<td class="review-rating-stars stars"><span class="star fill">1</span>'
             '<span class="star fill">2</span><span class="star">3</span></td></tr>'
             '<tr><td class="review-rating-header aircraft">Aircraft</td><td class="review-value">B737</td></tr>'
             '<tr><td class="review-rating-header wifi">Wifi</td><td class="review-rating-stars stars">'
             '<span class="star">1</span></td></tr></table>')
    arts = spark.createDataFrame([(1, 1, f"<article>{table}</article>"), (1, 2, "<article>no table</article>")],
                                 "page_id bigint, article_no int, article string")
    got = {(r.page_id, r.article_no): r.attributes for r in rp.rating_attributes(arts).collect()}
    assert got == {(1, 1): {"Aircraft": "B737", "Food & Beverages": "2", "Wifi": None}, (1, 2): {}}


def test_explode_aspects_with_short_parallel_arrays(spark):
    rows = [(1, [" Food ", "seat"], [[0], [3, 4]], ["Positive"], [[0.1, 0.2, 0.7], [0.5, 0.3, 0.2]], [0.7, 0.5]),
            (2, [], [], [], [], []),
            (3, ["FOOD"], [[1]], ["Positive"], [[0.2, 0.1, 0.7]], [0.9])]
    df = spark.createDataFrame(rows, "result_id bigint, aspect array<string>, position array<array<int>>, "
                                     "sentiment array<string>, probs array<array<double>>, "
                                     "confidence array<double>")
    got = sorted(tuple(r) for r in explode_aspects(df).collect())
    assert got == [(1, 0, " Food ", [0], "Positive", 0.7, 0.7), (1, 1, "seat", [3, 4], None, 0.5, 0.5),
                   (3, 0, "FOOD", [1], "Positive", 0.9, 0.7)]
    summary = {(r.aspect_key, r.sentiment): (r.n_mentions, round(r.avg_confidence, 6))
               for r in summarize_aspect_sentiment(explode_aspects(df)).collect()}
    assert summary == {("food", "Positive"): (2, 0.8), ("seat", None): (1, 0.5)}


def test_star_counts_on_a_table_ignore_repeats_and_session_zone(spark):
    late_jan = datetime(2018, 1, 31, 23, tzinfo=timezone.utc)
    rows = [(1, 5.0, late_jan), (1, 5.0, late_jan), (2, 5.0, datetime(2018, 1, 1, tzinfo=timezone.utc)),
            (3, 4.0, datetime(2018, 2, 1, tzinfo=timezone.utc))]
    df = spark.createDataFrame(rows, "review_id bigint, overall double, review_time timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = sorted((str(r.review_month), r.overall, r.n_reviews) for r in star_counts(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("2018-01-01", 5.0, 2), ("2018-02-01", 4.0, 1)]


def test_gradient_descent_equals_a_row_by_row_descent(spark):
    rows = [([0.0, 1.0], 1), ([0.0, 1.0], 1), ([0.0, 1.0], 0), ([1.0, 0.0], 0), ([0.5, 1.0], 1), ([1.0, 0.0], 0)]
    theta, losses = models.gradient_descent_logistic(
        spark.createDataFrame(rows, "features array<double>, label int"), rate=0.5, steps=40)

    def chance(weights, x):
        return 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, [1.0, *x]))))

    weights = [0.0, 0.0, 0.0]
    for loss in losses:
        off = [chance(weights, x) - y for x, y in rows]
        weights = [w - 0.5 * sum(d * [1.0, *x][j] for d, (x, _) in zip(off, rows)) / len(rows) for j, w in enumerate(weights)]
        expected = -sum(math.log((chance(weights, x) if y else 1 - chance(weights, x)) + 1e-5) for x, y in rows) / len(rows)
        assert loss == pytest.approx(expected, abs=1e-12)
    assert len(losses) == 40 and theta.tolist() == pytest.approx(weights, abs=1e-12)


def test_document_vectors_are_means_over_all_words(spark, capsys):
    docs = spark.createDataFrame([(1, ["a", "b", "a", "?"]), (2, ["?"]), (3, []), (4, None)], "id long, words array<string>")
    vectors = spark.createDataFrame([("a", [1.0] * 50), ("b", [float(i) for i in range(50)]), ("c", [9.0] * 50)], "word string, vector array<float>")
    found = airline._doc_vectors(docs, vectors, "words", ["id"])
    assert {r.id: r.vector for r in found.collect()} == {1: [(2 + i) / 4 for i in range(50)], 2: [0.0] * 50, 3: [0.0] * 50, 4: [0.0] * 50}
    # A vector moves as one row, not as one for each of its values.
    capsys.readouterr()
    found.explain(True)
    assert "posexplode" not in capsys.readouterr().out
