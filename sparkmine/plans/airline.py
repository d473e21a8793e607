"""Airline-review jobs: stored pages -> cleaned reviews -> reports and text features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.operators import evaluation as ev
from sparkmine.operators import networks as nw
from sparkmine.operators import profiling as pf
from sparkmine.operators import text as tx
from sparkmine.operators.joins import lookup_join
from sparkmine.operators.ordering import global_rank
from sparkmine.operators.sampling import with_hash_rank
from sparkmine.session import fresh_path, materialize
from sparkmine.sources import review_pages as rp
from sparkmine.sources.tables import read_table

# Column names and types of the cleaned review table, in order.
CLEAN_COLUMNS = [
    ("page_id", "bigint"), ("article_no", "int"), ("url", "string"), ("airline", "string"), ("rating", "int"),
    ("header", "string"), ("author", "string"), ("published", "date"), ("place", "string"), ("content", "string"),
    ("aircraft", "string"), ("traveller_type", "string"), ("seat_type", "string"), ("route", "string"),
    ("date_flown", "date"), ("seat_comfort", "int"), ("cabin_staff_service", "int"), ("food_beverages", "int"),
    ("ground_service", "int"), ("value_for_money", "int"), ("entertainment", "int"), ("recommended", "string"),
]
# Text attributes of the rating table: output column, attribute name.
TEXT_ATTRIBUTES = [("aircraft", "Aircraft"), ("traveller_type", "Type Of Traveller"), ("seat_type", "Seat Type"),
                   ("route", "Route"), ("recommended", "Recommended")]
# Star attributes: output column, attribute name (-1 when absent).
STAR_ATTRIBUTES = [("seat_comfort", "Seat Comfort"), ("cabin_staff_service", "Cabin Staff Service"),
                   ("food_beverages", "Food & Beverages"), ("ground_service", "Ground Service"),
                   ("value_for_money", "Value For Money"), ("entertainment", "Inflight Entertainment")]
CSV_COLUMNS = ["rating", "header", "content", "airline", "recommended"]
BADGE = r"^(?:✅\s*)?(Trip Verified|Not Verified)\s*\|"
FALLBACK_TOKEN = "flight"
LEMMA_POS_ORDER = ["n", "v", "a", "r"]
VECTOR_DIM = 50
BATCH_SIZE = 64
LEXICON_SCALE = 15.0
SEED = 42


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_pages")


def airline_review_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw record per review article of every stored page."""
    arts = rp.article_fields(rp.review_articles(_pages(spark, data_dir)))
    return arts.select("page_id", F.col("article_no").cast("int").alias("article_no"), "airline", "rating", "header",
                       "author", "published", "place", "content")


def airline_rating_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's rating table as a map of attribute name to value."""
    attrs = rp.rating_attributes(rp.review_articles(_pages(spark, data_dir)))
    return attrs.select("page_id", F.col("article_no").cast("int").alias("article_no"), "attributes")


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Pages that are the latest fetch of their url (largest fetched_at, then page_id).

    An aggregate per url with partial aggregation, then a semi-join, so a url
    fetched very often does not gather its rows in one task.
    """
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("m")).select(
        F.col("m.page_id").alias("page_id"))
    return pages.join(latest, "page_id", "left_semi")


def _month_date(text: Column) -> Column:
    return F.try_to_date(text, "MMMM yyyy")


def clean_articles(articles: DataFrame) -> DataFrame:
    """Typed, complete reviews with flattened attributes and the badge removed (plus ``badge``)."""
    req = ["rating", "header", "author", "published", "place", "content"]
    complete = articles.where(F.greatest(*[F.col(c).isNull().cast("int") for c in req]) == 0)
    m = F.col("attributes")
    attr = {name: F.try_element_at(m, F.lit(key)) for name, key in TEXT_ATTRIBUTES}
    stars = {name: F.coalesce(F.try_element_at(m, F.lit(key)).try_cast("int"), F.lit(-1))
             for name, key in STAR_ATTRIBUTES}
    content = F.col("content")
    has_badge = content.rlike(BADGE)
    cols = {
        "page_id": F.col("page_id"), "article_no": F.col("article_no").cast("int"), "url": F.col("url"),
        "airline": F.col("airline"), "rating": F.col("rating").try_cast("int"), "header": F.col("header"),
        "author": F.col("author"), "published": F.try_to_date(F.col("published"), "yyyy-MM-dd"),
        "place": F.col("place"),
        "content": F.when(has_badge, F.regexp_replace(content, BADGE, "")).otherwise(content),
        "date_flown": _month_date(F.try_element_at(m, F.lit("Date Flown"))),
        **attr, **stars,
    }
    badge = F.when(has_badge, F.regexp_extract(content, BADGE, 1))
    return complete.select(*[cols[c].alias(c) for c, _ in CLEAN_COLUMNS], badge.alias("badge"))


def clean_page_reviews(pages: DataFrame) -> DataFrame:
    """Cleaned reviews (plus ``badge``) of every given page; no choice among fetches."""
    return clean_review_articles(rp.review_articles(pages))


def clean_review_articles(articles: DataFrame) -> DataFrame:
    """Cleaned reviews (plus ``badge``) of extracted review articles."""
    fields = rp.article_fields(articles).drop("article")
    return clean_articles(fields.join(rp.rating_attributes(articles), ["page_id", "article_no"]))


def _clean_with_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_page_reviews(latest_fetches(_pages(spark, data_dir)))


def clean_airline_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, complete airline reviews from each url's latest fetch."""
    return _clean_with_badge(spark, data_dir).drop("badge")


def write_clean_airline_reviews(spark: SparkSession, data_dir: str, table_path: str, csv_path: str) -> None:
    """Job: write the cleaned review table (Parquet) and a CSV export with a header row, no index."""
    clean = materialize(clean_airline_reviews(spark, data_dir), "clean-airline-reviews")
    clean.write.mode("errorifexists").parquet(table_path)
    (clean.select(*CSV_COLUMNS).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(csv_path))


def airline_recommend_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per airline that recommend (yes) or not (no); absent cells are null."""
    clean = clean_airline_reviews(spark, data_dir).where(F.col("recommended").isin("yes", "no"))
    counts = clean.groupBy("airline").pivot("recommended", ["yes", "no"]).agg(F.count(F.lit(1)))
    return counts.select("airline", F.col("yes").cast("bigint").alias("n_yes"), F.col("no").cast("bigint").alias("n_no"))


def airline_review_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage per cleaned-review column that has nulls."""
    return pf.missing_report(clean_airline_reviews(spark, data_dir))


def airline_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per airline, plus an all-airlines row (airline null)."""
    clean = clean_airline_reviews(spark, data_dir)
    return (clean.rollup("airline").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"),
                                        F.grouping("airline").alias("_g"))
            .select("airline", "n_reviews", "avg_rating"))


def airline_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per airline and month, months without any included, with the mean rating of the month and of the last twelve."""
    clean = clean_airline_reviews(spark, data_dir).where("published IS NOT NULL")
    said = F.col("recommended").isin("yes", "no")
    months = clean.groupBy("airline", F.trunc("published", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), F.count("rating").alias("rated"),
        F.count_if(said).alias("said"), F.count_if(F.col("recommended") == "yes").alias("yes"))
    every = months.groupBy("airline").agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        "airline", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("airline").orderBy(number).rangeBetween(-11, 0)
    return every.join(months, ["airline", "month"], "left").select(
        "airline", "month", F.coalesce("n", F.lit(0)).alias("n_reviews"), F.try_divide("total", "rated").alias("avg_rating"),
        F.try_divide(F.sum("total").over(year), F.sum("rated").over(year)).alias("avg_rating_12m"),
        F.try_divide("yes", "said").alias("share_recommended"))


def verification_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct leading badges (null included) of the cleaned reviews, with counts."""
    return _clean_with_badge(spark, data_dir).groupBy("badge").agg(F.count(F.lit(1)).alias("n_reviews"))


def airline_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count per cleaned-review column, with the row count."""
    return pf.profile(clean_airline_reviews(spark, data_dir), dict(CLEAN_COLUMNS))


def _words(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lists").where(F.col("list_name") == list_name)


def _lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token, lemma``: one lemma per word, preferring word classes n, v, a, r."""
    rank = F.coalesce(F.array_position(F.array(*[F.lit(p) for p in LEMMA_POS_ORDER]), F.col("pos")),
                      F.lit(len(LEMMA_POS_ORDER) + 1))
    lem = _words(spark, data_dir, "lemma").where(F.col("lemma").isNotNull())
    return lem.groupBy(F.col("word").alias("token")).agg(F.min_by("lemma", F.struct(rank, F.col("lemma"))).alias("lemma"))


def corpus_tokens(clean: DataFrame, english: DataFrame, stop: DataFrame, lemmas: DataFrame) -> DataFrame:
    """``page_id, article_no, content_tokens, header_tokens`` of dictionary, non-stop, lemmatized tokens.

    The cleaned reviews are read once: both fields explode in one generator,
    with one marker row per review so a review whose tokens are all dropped
    still comes back (with the fallback token).  The word lists join as
    lookups, and a single group by review puts the tokens back in order.
    """
    keys = ["page_id", "article_no"]

    def tagged(field: str) -> Column:
        return F.transform(tx.unicode_letter_tokens(F.col(field)),
                           lambda t, i: F.struct(F.lit(field).alias("field"), i.alias("pos"), t.alias("token")))

    marker = F.array(F.struct(F.lit("").alias("field"), F.lit(-1).alias("pos"),
                              F.lit(None).cast("string").alias("token")))
    both = clean.select(*keys, F.inline(F.concat(marker, tagged("content"), tagged("header"))))
    words = english.select(F.col("word").alias("token")).distinct().withColumn("is_word", F.lit(True))
    stops = stop.select(F.col("word").alias("token")).distinct().withColumn("is_stop", F.lit(True))
    looked = lookup_join(lookup_join(lookup_join(both, words, "token", "left"), stops, "token", "left"),
                         lemmas, "token", "left")
    kept = looked.where((F.col("field") == "") | (F.col("is_word") & F.col("is_stop").isNull()))
    grouped = kept.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("field", "pos", F.coalesce("lemma", "token").alias("tok"))))
        .alias("_s"))
    fallback = F.array(F.lit(FALLBACK_TOKEN))

    def field_list(field: str) -> Column:
        toks = F.transform(F.filter("_s", lambda x: x["field"] == field), lambda x: x["tok"])
        return F.when(F.size(toks) == 0, fallback).otherwise(toks).alias(f"{field}_tokens")

    return grouped.select(*keys, field_list("content"), field_list("header"))


def airline_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-word, stop-word-free, lemmatized token lists of review bodies and headers."""
    clean = clean_airline_reviews(spark, data_dir)
    return corpus_tokens(clean, _words(spark, data_dir, "english"), _words(spark, data_dir, "stopword"),
                         _lemmas(spark, data_dir))


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(airline_corpus_tokens(spark, data_dir), "airline-corpus-tokens")


def _vocabulary(tokens: DataFrame) -> DataFrame:
    all_tokens = (tokens.select(F.explode("content_tokens").alias("token"))
                  .unionByName(tokens.select(F.explode("header_tokens").alias("token"))))
    return tx.vocabulary_ids(all_tokens)


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids by corpus frequency, ``<unk>`` = 0."""
    return _vocabulary(_tokens(spark, data_dir))


def _encode(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    keys = ["page_id", "article_no"]
    ids = vocab.select("token", "token_id")
    out = tokens.select(*keys)
    for field, name in (("content_tokens", "content_ids"), ("header_tokens", "header_ids")):
        ex = tx.explode_tokens(tokens, keys, field)
        mapped = ex.join(ids, "token", "left").select(*keys, "pos", F.coalesce("token_id", F.lit(0)).alias("tid"))
        lists = tx.regroup_tokens(mapped, tokens, keys, "tid", name)
        out = out.join(lists, keys)
    return out


def encoded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body and header token ids per review (unknown tokens map to 0)."""
    tokens = _tokens(spark, data_dir)
    return _encode(tokens, materialize(_vocabulary(tokens), "airline-vocabulary"))


def padded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive batches of 64 reviews in (page_id, article_no) order, right-padded with zeros."""
    enc = materialize(encoded_reviews(spark, data_dir), "airline-encoded")
    ranked = global_rank(enc.withColumn("_p", F.col("page_id").cast("double")), ["page_id", "article_no"], "_p",
                         out="rn")
    batched = ranked.select("*", F.floor((F.col("rn") - 1) / BATCH_SIZE).cast("bigint").alias("batch_no"),
                            F.size("content_ids").alias("length"))
    widest = batched.groupBy("batch_no").agg(F.max("length").alias("_w"))
    return batched.join(widest, "batch_no").select(
        "batch_no", "page_id", "article_no",
        F.concat("content_ids", F.array_repeat(F.lit(0), F.col("_w") - F.col("length"))).alias("padded_ids"),
        F.col("length").cast("int").alias("length"))


def write_padded_batches(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Job: write the padded batch table for an outside sequence trainer."""
    padded_batches(spark, data_dir).write.mode("errorifexists").partitionBy("batch_no").parquet(out_path)


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "word_vector_lines")
    fields = F.split(F.btrim(F.col("line")), " ", -1)
    nums = F.slice(fields, 2, VECTOR_DIM + 1)
    ok = (F.size(fields) == VECTOR_DIM + 1) & F.forall(nums, lambda x: x.rlike(_NUMBER))
    return lines.select("line_no", F.get(fields, 0).alias("word"), ok.alias("ok"),
                        F.transform(nums, lambda x: x.cast("float")).alias("vector"))


def word_vectors_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 50-value vector per word; malformed lines skipped; the last line of a word wins."""
    used = _vector_lines(spark, data_dir).where("ok")
    return used.groupBy("word").agg(F.max_by("vector", "line_no").alias("vector"))


def word_vector_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped (malformed or header) word-vector lines."""
    return _vector_lines(spark, data_dir).where(~F.col("ok")).select("line_no", "word")


def _zeros() -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), VECTOR_DIM)


def vocabulary_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector per vocabulary id; zeros and ``missing`` when the word has none (always for ``<unk>``)."""
    vocab = _vocabulary(_tokens(spark, data_dir))
    vec = word_vectors_ingest(spark, data_dir).select(F.col("word").alias("token"), "vector")
    joined = vocab.join(vec, "token", "left")
    missing = F.col("vector").isNull() | (F.col("token_id") == 0)
    return joined.select("token_id", "token", F.when(missing, _zeros()).otherwise(F.col("vector")).alias("vector"),
                         missing.alias("missing"))


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct term in each review body."""
    return tx.term_counts(_tokens(spark, data_dir), ["page_id", "article_no"], "content_tokens")


def review_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed TF-IDF of body terms, L2-normalized per review."""
    tokens = _tokens(spark, data_dir)
    keys = ["page_id", "article_no"]
    n_docs = tokens.count()
    counts = tx.term_counts(tokens, keys, "content_tokens")
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = counts.join(df, "term").select(*keys, "term", (F.col("n") * (F.log(F.lit(1.0 + n_docs) / (F.col("df") + 1))
                                                                      + 1)).alias("w"))
    # One shuffle by review; each window holds one review's distinct terms.
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(*keys)))
    return w.select(*keys, "term", (F.col("w") / norm).alias("weight"))


def _doc_vectors(tokens: DataFrame, vectors: DataFrame, field: str, keys: list[str]) -> DataFrame:
    """Mean word vector of ``field`` per document; unknown words add zeros but count."""
    words = tokens.select(*keys, F.explode(field).alias("word"))
    # Only vectors of words that occur are kept.  These are few, so they mostly go to the words and not the words to them.
    known = materialize(vectors.join(words.select("word").distinct(), "word", "left_semi"), "known-word-vectors")
    # One column per dimension keeps each document's sums in one row.
    sums = words.join(known, "word").groupBy(*keys).agg(*[F.sum(F.col("vector")[d].cast("double")).alias(f"_{d}") for d in range(VECTOR_DIM)])
    sizes = tokens.select(*keys, F.size(field).alias("_len"))
    total = F.array(*[F.coalesce(f"_{d}", F.lit(0.0)) for d in range(VECTOR_DIM)])
    return sizes.join(sums, keys, "left").select(*keys, F.transform(total, lambda x: F.when(F.col("_len") > 0, x / F.col("_len"))
                                                                    .otherwise(F.lit(0.0))).alias("vector"))


def review_document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word vector of each review body."""
    return _doc_vectors(_tokens(spark, data_dir), word_vectors_ingest(spark, data_dir), "content_tokens",
                        ["page_id", "article_no"])


def _lexicon_scores(spark: SparkSession, data_dir: str, tokens: DataFrame) -> DataFrame:
    keys = ["page_id", "article_no"]
    lex = (_words(spark, data_dir, "lexicon").where(F.col("valence").isNotNull())
           .groupBy(F.col("word").alias("term")).agg(F.avg("valence").alias("valence")))
    counts = tx.term_counts(tokens, keys, "content_tokens")
    s = counts.join(lex, "term").groupBy(*keys).agg(F.sum(F.col("n") * F.col("valence")).alias("s"))
    clean = clean_airline_reviews(spark, data_dir).select(*keys, "recommended")
    scored = tokens.select(*keys).join(s, keys, "left").join(clean, keys, "left")
    total = F.coalesce(F.col("s"), F.lit(0.0))
    compound = total / F.sqrt(total * total + F.lit(LEXICON_SCALE))
    return scored.select(*keys, compound.alias("compound"),
                         F.when(compound > 0, 1).otherwise(-1).alias("predicted"),
                         F.when(F.col("recommended") == "yes", 1).otherwise(-1).alias("label"))


def lexicon_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon valence score, predicted polarity and recommendation label per review."""
    return _lexicon_scores(spark, data_dir, _tokens(spark, data_dir))


def lexicon_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and hard AUC of the lexicon polarity against recommendations."""
    s = lexicon_sentiment_scores(spark, data_dir)
    return ev.binary_metrics(s.select(F.when(F.col("label") == 1, 1).otherwise(0).alias("label"),
                                      F.when(F.col("predicted") == 1, 1).otherwise(0).alias("prediction")))


def token_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded review table to storage and read it back."""
    path = fresh_path(spark, "encoded-reviews")
    encoded_reviews(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def _classifier_data(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["page_id", "article_no"]
    tokens = _tokens(spark, data_dir)
    vectors = materialize(word_vectors_ingest(spark, data_dir), "airline-word-vectors")
    body = _doc_vectors(tokens, vectors, "content_tokens", keys).withColumnRenamed("vector", "vb")
    head = _doc_vectors(tokens, vectors, "header_tokens", keys).withColumnRenamed("vector", "vh")
    clean = clean_airline_reviews(spark, data_dir).select(*keys, "recommended")
    data = (body.join(head, keys).join(clean, keys)
            .select(*keys, F.concat("vb", "vh").alias("features"),
                    F.when(F.col("recommended") == "yes", 1.0).otherwise(0.0).alias("label"),
                    (F.col("page_id") * 1000 + F.col("article_no")).alias("doc_key")))
    ranked = with_hash_rank(data, "doc_key", SEED)
    n = ranked.count()
    n_test = -(-n * 20 // 100)
    n_valid = -(-(n - n_test) * 10 // 100)
    split = (F.when(F.col("hash_rank") <= n_test, F.lit("test"))
             .when(F.col("hash_rank") <= n_test + n_valid, F.lit("validation")).otherwise(F.lit("train")))
    return materialize(ranked.withColumn("split", split), "airline-classifier-data")


# Reviews held out for validation are fold 1, those to train on fold 0.
RECOMMEND_NETWORK, RECOMMEND_EPOCHS = nw.Setting(hidden=(32,), penalty=0.01), 60


def _fit_recommend_network(data: DataFrame):
    """A small network on the training split, and its losses on both splits after each epoch."""
    examples = data.where(F.col("split") != "test").withColumn("fold", F.when(F.col("split") == "validation", 1).otherwise(0))
    networks, history = nw.fit_networks(examples, [RECOMMEND_NETWORK], held=[1], epochs=RECOMMEND_EPOCHS, seed=SEED)
    return networks[0, 1], history


def recommend_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split probability that a review recommends the airline, from embedded body and header.

    Split 72 / 8 / 20 by seeded hash rank (held-out sizes rounded up); a dense
    network is trained on the training split only and saved.
    """
    data = _classifier_data(spark, data_dir)
    network, _ = _fit_recommend_network(data)
    nw.save_network(spark, network, fresh_path(spark, "recommend-classifier"))
    scored = data.where(F.col("split") == "test").withColumn("probability", nw.network_probability(network))
    return scored.select("page_id", "article_no", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"),
                         F.col("label").cast("int").alias("label"))


def recommend_classifier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation loss after each epoch of one fit."""
    _, history = _fit_recommend_network(_classifier_data(spark, data_dir))
    return history.select("epoch", F.col("loss").alias("train_loss"), F.col("held_loss").alias("validation_loss"))
