"""Stored airline-review listing pages -> one raw record per review article.

Everything is a column expression over the page's HTML string: the article
elements are cut out with one regular expression, exploded with their
position, and each field is extracted from its article's HTML.  A page is
processed inside one task with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.html import class_pattern, element_text, first_group, inner
from sparkmine.functions.strings import last_parenthesized, strip_ws

ARTICLE = r"(?s)<article\b[^>]*>.*?</article>"
_ARTICLE_OPEN = r"^<article\b[^>]*>"


def _has_class_word(tag_html: Column, pattern: str) -> Column:
    cls = F.regexp_extract(tag_html, r'^<article\b[^>]*\bclass="([^"]*)"', 1)
    return F.concat(F.lit(" "), cls, F.lit(" ")).rlike(rf"\s{pattern}\s")


def _is_review_article(article: Column) -> Column:
    opening = F.regexp_extract(article, _ARTICLE_OPEN, 0)
    return _has_class_word(opening, "comp_media-review-rated") & _has_class_word(opening, "review-[0-9]+")


def review_articles(pages: DataFrame) -> DataFrame:
    """``page_id, airline, url, fetched_at, article_no, article`` for every review article.

    Review articles carry the class words ``comp_media-review-rated`` and
    ``review-<digits>``; ``article_no`` is the 1-based position among them.
    """
    arts = F.regexp_extract_all(F.col("html"), F.lit(ARTICLE), 0)
    reviews = F.filter(arts, _is_review_article)
    return pages.select("page_id", "airline", "url", "fetched_at",
                        F.posexplode(reviews).alias("pos", "article")).select(
        "page_id", "airline", "url", "fetched_at", (F.col("pos") + 1).alias("article_no"), "article")


def article_fields(articles: DataFrame) -> DataFrame:
    """Add the raw review fields; a missing element gives null.

    Inner HTML is cut first into plain columns; text decoding then works on
    those columns, so no regular expression runs twice on the same article.
    """
    a = F.col("article")
    body_h2 = r"(?s)" + class_pattern("div", "body") + r".*?<h2\b[^>]*>(.*?)</h2>"
    author_pat = r'(?s)<span\b[^>]*\bitemprop="author"[^>]*>\s*<span\b[^>]*>(.*?)</span>'
    time_tag = first_group(a, r'(<time\b[^>]*\bitemprop="datePublished"[^>]*>)')
    raw = articles.select(
        "*",
        inner(inner(a, class_pattern("div", "rating-10"), "div"), r"<span\b[^>]*>", "span").alias("_rating"),
        first_group(a, body_h2).alias("_header"),
        first_group(a, author_pat).alias("_author"),
        first_group(time_tag, r'\bdatetime="([^"]*)"').alias("published"),
        inner(a, r"<h3\b[^>]*>", "h3").alias("_h3"),
        inner(a, class_pattern("div", "text_content"), "div").alias("_content"))
    texts = raw.select(
        *[c for c in raw.columns if not c.startswith("_")],
        element_text(F.col("_rating")).alias("rating"),
        element_text(F.col("_header")).alias("_header_text"),
        element_text(F.col("_author")).alias("author"),
        strip_ws(element_text(F.col("_h3"))).alias("_h3_text"),
        strip_ws(element_text(F.col("_content"))).alias("content"))
    return texts.select(
        *[c for c in articles.columns], "rating", F.btrim(F.col("_header_text"), F.lit('"')).alias("header"),
        "author", "published", last_parenthesized(F.col("_h3_text")).alias("place"), "content")


def rating_attributes(articles: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``keys..., attributes map<string,string>`` from each article's rating table.

    Table rows are exploded into a flat table so every extraction is a plain
    (code-generated) column expression; when a name repeats, the later row
    wins; an article without rows gets an empty map.
    """
    keys = keys or ["page_id", "article_no"]
    table = inner(F.col("article"), class_pattern("table", "review-ratings"), "table")
    rows = F.coalesce(F.regexp_extract_all(table, F.lit(r"(?s)<tr\b[^>]*>(.*?)</tr>"), 1),
                      F.array().cast("array<string>"))
    exploded = articles.select(*keys, F.posexplode_outer(rows).alias("row_no", "row"))
    key_pat = r'(?s)<td\b[^>]*\bclass="review-rating-header[^"]*"[^>]*>(.*?)</td>'
    val_pat = r"(?s)" + class_pattern("td", "review-value") + r"(.*?)</td>"
    star_pat = r'(?s)<span\b[^>]*\bclass="star fill"[^>]*>(.*?)</span>'
    raw = exploded.select(*keys, "row_no", first_group(F.col("row"), key_pat).alias("_k"),
                          first_group(F.col("row"), val_pat).alias("_v"),
                          F.regexp_extract_all(F.col("row"), F.lit(star_pat), 1).alias("_s"))
    cells = raw.select(*keys, "row_no", element_text(F.col("_k")).alias("key"),
                       F.coalesce(element_text(F.col("_v")),
                                  F.array_max(F.transform(F.col("_s"), element_text))).alias("value"))
    # One small shuffle of (key, row, value) triples, never of the HTML.  Sorted
    # by (key, row), the last entry of each run of equal keys is the later row.
    entry = F.when(F.col("key").isNotNull(), F.struct("key", "row_no", "value"))
    grouped = cells.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    last = F.filter(F.col("_e"), lambda e, i: (i + 1 >= F.size(F.col("_e")))
                    | (e["key"] != F.get(F.col("_e"), i + 1)["key"]))
    pairs = F.transform(last, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return grouped.select(*keys, F.map_from_entries(pairs).alias("attributes"))
