"""Streaming jobs: the final tables must not depend on batch cuts, restarts or repeated deliveries.

Each test lands a table as several files in delivery order, runs the stream
over part of them, stops, lands the rest (plus a repeated delivery) and
restarts from the same checkpoint.  The result must equal the batch job (or
the SQL statement) over the whole table.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from compare import assert_same, rows_of
from sparkmine.plans.airline import clean_airline_reviews
from sparkmine.plans.streams import REVIEW_STREAM_STAR_COUNTS_SQL
from sparkmine.streaming import review_pages as page_stream
from sparkmine.streaming import star_counts as count_stream


def _land_in_chunks(table_path: str, order_col: str, landing: str, n_chunks: int) -> list[str]:
    """Write the table sorted by ``order_col`` as ``n_chunks`` files; returns their paths."""
    table = pq.read_table(table_path).sort_by(order_col)
    size = -(-table.num_rows // n_chunks)
    paths = []
    for i in range(n_chunks):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _redeliver(path: str, landing: str, name: str) -> None:
    pq.write_table(pq.read_table(path), os.path.join(landing, name))


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_page_stream_equals_batch_cleaning_across_restarts(spark, tmp_path, odd_dir):
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    chunks = _land_in_chunks(os.path.join(odd_dir, "review_pages.parquet"), "fetched_at", str(staging), 5)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    for path in chunks[:2]:
        os.replace(path, landing / os.path.basename(path))
    _run(page_stream.start_review_page_stream(spark, str(landing), out, ck, max_files_per_trigger=1))

    for path in chunks[2:]:
        os.replace(path, landing / os.path.basename(path))
    _redeliver(str(landing / "part-001.parquet"), str(landing), "part-900.parquet")
    _run(page_stream.start_review_page_stream(spark, str(landing), out, ck, max_files_per_trigger=2))

    got = rows_of(page_stream.read_review_table(spark, out).toPandas())
    want = rows_of(clean_airline_reviews(spark, odd_dir).toPandas())
    assert got == want


def test_page_stream_quarantines_pages_without_articles(spark, tmp_path):
    # Made-up pages for the test: one with a review article, one without.
    article = ('<article class="comp comp_media-review-rated list-item review-1">'
               '<div class="rating-10"><span>7</span></div><div class="body"><h2>"Fine"</h2></div>'
               '<h3><span itemprop="author"><span>A B</span></span> (Peru) '
               '<time itemprop="datePublished" datetime="2020-01-02">2nd</time></h3>'
               '<div class="text_content">Good</div></article>')
    rows = [(1, "x", 1, "u1", "2024-07-01 00:00:00", f"<html>{article}</html>"),
            (2, "x", 2, "u2", "2024-07-01 00:00:00", "<html><p>nothing here</p></html>")]
    pages = spark.createDataFrame(rows, "page_id bigint, airline string, page_no int, url string, "
                                        "fetched_at string, html string").selectExpr(
        "page_id", "airline", "page_no", "url", "cast(fetched_at as timestamp) as fetched_at", "html")
    src = str(tmp_path / "src")
    pages.coalesce(1).write.parquet(src)
    out = str(tmp_path / "out")
    _run(page_stream.start_review_page_stream(spark, src, out, str(tmp_path / "ck")))
    assert [r.page_id for r in page_stream.read_quarantine(spark, out).collect()] == [2]
    assert [(r.page_id, r.rating, r.place) for r in page_stream.read_review_table(spark, out).collect()] == [
        (1, 7, "Peru")]


def test_star_count_stream_counts_each_review_once(spark, tmp_path, odd_dir):
    source = os.path.join(odd_dir, "product_reviews.parquet")
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    chunks = _land_in_chunks(source, "ingested_at", str(staging), 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    os.replace(chunks[0], landing / os.path.basename(chunks[0]))
    _run(count_stream.start_star_count_stream(spark, str(landing), out, ck, max_files_per_trigger=1))
    for path in chunks[1:]:
        os.replace(path, landing / os.path.basename(path))
    _redeliver(str(landing / "part-000.parquet"), str(landing), "part-900.parquet")
    _run(count_stream.start_star_count_stream(spark, str(landing), out, ck, max_files_per_trigger=1))

    assert_same(count_stream.read_star_counts(spark, out), odd_dir, REVIEW_STREAM_STAR_COUNTS_SQL)
