"""Magazine-review sentiment jobs over ``product_reviews`` and ``word_lists``.

Flow: deduplicated labelled reviews -> seeded, exact-size stratified test
split -> class-balanced training set -> letters-only, stop-word-free Porter
stems -> 200-term vocabulary fitted on training reviews -> min-max scaled
counts -> point-biserial selection -> classifiers.
"""

from __future__ import annotations

import json
import math
import random
from functools import cached_property
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import evaluation as ev
from sparkmine.operators import networks as nw
from sparkmine.operators import text as tx
from sparkmine.operators.forest import grown_forest, out_of_bag_accuracy
from sparkmine.operators.sampling import holdout_split
from sparkmine.session import materialize
from sparkmine.sources.tables import read_table

SEED = 42
TEST_SHARE = 0.1
VOCABULARY_SIZE = 200
SELECT_ABOVE = 0.1
SELECT_BELOW = -0.05
FIXED_PRIORS = (0.2, 0.8)
LENGTH_QUANTILES = [0.5, 0.9, 0.99]

PRODUCT_REVIEW_LABELS_SQL = """
SELECT DISTINCT review_id, review_text, overall, CASE WHEN overall > 3 THEN 1 ELSE 0 END AS liked
FROM product_reviews WHERE overall IS NOT NULL AND overall <> 3.0 AND review_text IS NOT NULL
"""

LABEL_BALANCE_SQL = f"""
SELECT liked, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({PRODUCT_REVIEW_LABELS_SQL}) l GROUP BY liked
"""

STRATIFIED_TEST_SPLIT_SQL = f"""
WITH r AS (
  SELECT review_id, liked,
         row_number() OVER (PARTITION BY liked ORDER BY md5('{SEED}:' || CAST(review_id AS VARCHAR))) AS rn,
         count(*) OVER (PARTITION BY liked) AS m
  FROM ({PRODUCT_REVIEW_LABELS_SQL}) l
)
SELECT review_id, liked, CASE WHEN rn <= floor({TEST_SHARE} * m) THEN 'test' ELSE 'rest' END AS split FROM r
"""

BALANCED_TRAINING_SET_SQL = f"""
WITH s AS ({STRATIFIED_TEST_SPLIT_SQL}),
r AS (SELECT review_id, liked,
             row_number() OVER (PARTITION BY liked ORDER BY md5('{SEED}:' || CAST(review_id AS VARCHAR))) AS rn
      FROM s WHERE split = 'rest'),
c AS (SELECT liked, count(*) AS n FROM r GROUP BY liked),
k AS (SELECT min(n) AS m, arg_min(liked, n * 2 + liked) AS minority FROM c)
SELECT review_id, liked FROM r, k WHERE r.liked = k.minority OR r.rn <= k.m
"""


def product_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered review, neutral and textless ones dropped, with ``liked``."""
    raw = read_table(spark, data_dir, "product_reviews").select("review_id", "review_text", "overall")
    once = raw.dropDuplicates(["review_id"])
    kept = once.where(F.col("overall").isNotNull() & (F.col("overall") != 3.0) & F.col("review_text").isNotNull())
    return kept.select("review_id", "review_text", "overall",
                       F.when(F.col("overall") > 3, 1).otherwise(0).alias("liked"))


def write_product_review_labels(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Job: write the labelled review table."""
    product_review_labels(spark, data_dir).write.mode("errorifexists").parquet(out_path)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of liked and not-liked reviews."""
    counts = product_review_labels(spark, data_dir).groupBy("liked").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.select("liked", "n", (F.col("n") / F.lit(total)).alias("share"))


def _split_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = product_review_labels(spark, data_dir).select("review_id", "liked")
    return holdout_split(labels, "review_id", TEST_SHARE, SEED, round_up=False, held="test", rest="rest",
                         part_cols=["liked"])


def stratified_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, the floor(10%) reviews with the smallest seeded hash keys are the test set."""
    return _split_ranked(spark, data_dir).select("review_id", "liked", "split")


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """All minority-class training reviews and as many majority ones by hash rank."""
    ranked = materialize(_split_ranked(spark, data_dir), "review-split")
    per_class = ranked.groupBy("liked").agg(F.count_if(F.col("split") == "test").alias("t"),
                                            F.count_if(F.col("split") == "rest").alias("n")).collect()
    test_counts = {r["liked"]: r["t"] for r in per_class}
    sizes = {r["liked"]: r["n"] for r in per_class if r["n"] > 0}
    rest = ranked.where(F.col("split") == "rest")
    if not sizes:
        return rest.select("review_id", "liked")
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    minority, m = (0, n0) if n0 <= n1 else (1, n1)
    majority = 1 - minority
    # Test reviews hold the smallest keys of each class, so rank among the rest is rank - test count.
    keep = (F.col("liked") == minority) | ((F.col("liked") == majority) &
                                            (F.col("hash_rank") - F.lit(test_counts.get(majority, 0)) <= m))
    return rest.where(keep).select("review_id", "liked")


def _stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lists").where(F.col("list_name") == "stopword").select("word")


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters-only, lower-case, stop-word-free, Porter-stemmed review text."""
    labels = product_review_labels(spark, data_dir)
    return tx.clean_and_stem(labels, "review_id", "review_text", _stopwords(spark, data_dir))


def _terms(clean: DataFrame) -> DataFrame:
    words = F.filter(F.split(F.col("clean_text"), " "), lambda w: F.length(w) >= 2)
    return clean.select("review_id", words.alias("terms"))


class _Features:
    """Materialized intermediate tables shared by the feature and model jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.train = materialize(balanced_training_set(spark, data_dir), "review-train")
        clean = materialize(clean_review_text(spark, data_dir), "review-clean")
        counts = tx.term_counts(_terms(clean), ["review_id"], "terms")
        train_counts = counts.join(self.train.select("review_id"), "review_id", "left_semi")
        self.vocab = materialize(tx.top_terms(train_counts, VOCABULARY_SIZE).select("term"), "review-vocab")
        # The vocabulary has at most VOCABULARY_SIZE rows.
        self.counts = materialize(counts.join(F.broadcast(self.vocab), "term", "left_semi"), "review-term-counts")

    @cached_property
    def split(self) -> DataFrame:
        return materialize(_split_ranked(self.spark, self.data_dir).select("review_id", "liked", "split"),
                           "review-split")

    @cached_property
    def ranges(self) -> dict[str, tuple[float, float]]:
        """Training min and max count per vocabulary term (min 0 when a review lacks the term)."""
        n_train = self.train.count()
        stats = (self.counts.join(self.train.select("review_id"), "review_id", "left_semi")
                 .groupBy("term").agg(F.count(F.lit(1)).alias("k"), F.min("n").alias("mn"), F.max("n").alias("mx")))
        ranges = {r["term"]: (float(r["mn"]) if r["k"] == n_train else 0.0, float(r["mx"])) for r in stats.collect()}
        for t in [r["term"] for r in self.vocab.collect()]:
            ranges.setdefault(t, (0.0, 0.0))
        return ranges

    def scaled(self) -> DataFrame:
        """``review_id, term, value`` for every labelled review and vocabulary term with value != 0."""
        rng = self.spark.createDataFrame([(t, lo, hi) for t, (lo, hi) in self.ranges.items()],
                                         "term string, lo double, hi double")
        span = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
        present = self.counts.join(F.broadcast(rng), "term").select(
            "review_id", "term", ((F.col("n") - F.col("lo")) / span).alias("value"))
        # Terms present in every training review have lo > 0: absent reviews get a non-zero value too.
        shifted = [(t, lo, hi) for t, (lo, hi) in self.ranges.items() if lo != 0.0]
        out = present
        if shifted:
            sh = self.spark.createDataFrame(shifted, "term string, lo double, hi double")
            absent = (self.split.select("review_id")
                      .select("review_id", F.explode(F.array(*[F.lit(t) for t, _, _ in shifted])).alias("term"))
                      .join(self.counts.select("review_id", "term"), ["review_id", "term"], "left_anti")
                      .join(F.broadcast(sh), "term")
                      .select("review_id", "term",
                              ((0.0 - F.col("lo")) / F.when(F.col("hi") == F.col("lo"), F.lit(1.0))
                               .otherwise(F.col("hi") - F.col("lo"))).alias("value")))
            out = out.unionByName(absent)
        return out.where(F.col("value") != 0)

    def selection(self) -> DataFrame:
        """``term, r, selected`` from moments of the explicit values merged with implicit zeros."""
        scaled = self.scaled().join(self.train, "review_id")
        y = F.col("liked").cast("double")
        per = scaled.groupBy("term").agg(F.count(F.lit(1)).alias("k"), F.avg("value").alias("mx"),
                                         (F.var_pop("value") * F.count(F.lit(1))).alias("m2"),
                                         (F.covar_pop("value", y) * F.count(F.lit(1))).alias("cxy"),
                                         F.sum(y).alias("sy"))
        g = self.train.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("liked").cast("double")).alias("sy"),
                           (F.var_pop(F.col("liked").cast("double")) * F.count(F.lit(1))).alias("m2y")).first()
        n, sy_all, m2y = float(g["n"]), float(g["sy"] or 0.0), float(g["m2y"] or 0.0)
        vocab = self.spark.createDataFrame([(t,) for t in self.ranges], "term string")
        k = F.coalesce(F.col("k"), F.lit(0)).cast("double")
        mx = F.coalesce(F.col("mx"), F.lit(0.0))
        my_a = F.when(k > 0, F.col("sy") / k).otherwise(F.lit(0.0))
        my_b = F.when(F.lit(n) - k > 0, (F.lit(sy_all) - F.coalesce(F.col("sy"), F.lit(0.0))) / (F.lit(n) - k)) \
            .otherwise(F.lit(0.0))
        m2x = F.coalesce(F.col("m2"), F.lit(0.0)) + mx * mx * k * (F.lit(n) - k) / F.lit(n)
        cxy = F.coalesce(F.col("cxy"), F.lit(0.0)) + mx * (my_a - my_b) * k * (F.lit(n) - k) / F.lit(n)
        r = F.when((m2x > 0) & (F.lit(m2y) > 0), cxy / F.sqrt(m2x * F.lit(m2y)))
        out = vocab.join(per, "term", "left").select("term", r.alias("r"))
        return out.select("term", "r", F.coalesce((F.col("r") > SELECT_ABOVE) | (F.col("r") < SELECT_BELOW),
                                                  F.lit(False)).alias("selected"))

    def matrix(self) -> tuple[DataFrame, list[str]]:
        """``review_id, liked, split, in_train, features`` over the selected terms (sorted)."""
        terms = sorted(r["term"] for r in self.selection().where("selected").collect())
        scaled = self.scaled().join(F.broadcast(self.spark.createDataFrame([(t,) for t in terms], "term string")),
                                    "term", "left_semi")
        per_review = scaled.groupBy("review_id").agg(F.map_from_entries(F.collect_list(F.struct("term", "value")))
                                                     .alias("m"))
        vec = F.array(*[F.coalesce(F.col("m")[t], F.lit(0.0)) for t in terms]) if terms else F.array().cast(
            "array<double>")
        base = self.split.join(self.train.select("review_id", F.lit(True).alias("in_train")), "review_id", "left")
        mat = base.join(per_review, "review_id", "left").select(
            "review_id", "liked", "split", F.coalesce("in_train", F.lit(False)).alias("in_train"),
            vec.alias("features"))
        return materialize(mat, "review-matrix"), terms


def top_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the 200 most frequent training terms in every labelled review."""
    return _Features(spark, data_dir).counts.select("review_id", "term", "n")


def scaled_term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts min-max scaled by training ranges (non-zero values only)."""
    return _Features(spark, data_dir).scaled()


def point_biserial_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each scaled term with the label on training reviews, and the selection."""
    return _Features(spark, data_dir).selection()


def _examples(matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of a feature matrix, with a label and a vector."""
    data = matrix.select("review_id", "split", "in_train", F.col("liked").cast("double").alias("label"),
                         array_to_vector("features").alias("fvec"))
    return data.where("in_train"), data.where(F.col("split") == "test")


def _model_data(spark: SparkSession, data_dir: str):
    mat, terms = _Features(spark, data_dir).matrix()
    return *_examples(mat), len(terms)


def _rff(train: DataFrame, test: DataFrame, d: int, n_features: int = 200, gamma: float | None = None):
    """Random Fourier features approximating an RBF kernel (gamma = 1 / d by default).

    The projection is one NumPy product per Arrow batch inside the tasks.
    """
    rng = np.random.default_rng(SEED)
    gamma = gamma if gamma is not None else 1.0 / max(d, 1)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(max(d, 1), n_features))
    b = rng.uniform(0, 2 * math.pi, size=n_features)
    scale = math.sqrt(2.0 / n_features)

    @F.pandas_udf("array<double>")
    def project(col: pd.Series) -> pd.Series:
        x = np.stack([np.asarray(v, dtype=float) for v in col]) if len(col) else np.zeros((0, max(d, 1)))
        if x.shape[1] == 0:
            x = np.zeros((len(col), 1))
        z = scale * np.cos(x @ w + b)
        return pd.Series(list(z))

    def proj(df):
        return df.withColumn("fvec", array_to_vector(project(vector_to_array("fvec"))))
    return proj(train), proj(test)


def _metrics_row(name: str, scored: DataFrame) -> DataFrame:
    pred = scored.select(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
    return ev.binary_metrics(pred).select(F.lit(name).alias("model"), "accuracy", "precision", "recall", "auc", "f1")


def sentiment_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of six classifier families on the selected term features."""
    train, test, d = _model_data(spark, data_dir)
    n = train.count()
    models = {
        "gaussian_nb": NaiveBayes(featuresCol="fvec", labelCol="label", modelType="gaussian"),
        "random_forest": RandomForestClassifier(featuresCol="fvec", labelCol="label", numTrees=250, maxDepth=30,
                                                minInstancesPerNode=4, featureSubsetStrategy="0.5", seed=SEED),
        "decision_tree": DecisionTreeClassifier(featuresCol="fvec", labelCol="label", maxDepth=30, impurity="gini",
                                                seed=SEED),
        "logistic_l1": LogisticRegression(featuresCol="fvec", labelCol="label", regParam=1.0 / max(n, 1),
                                          elasticNetParam=1.0, standardization=False),
        "mlp": MultilayerPerceptronClassifier(featuresCol="fvec", labelCol="label", layers=[max(d, 1), 10, 30, 10, 2],
                                              seed=SEED, maxIter=200),
    }
    out = None
    for name, est in models.items():
        scored = est.fit(train).transform(test)
        row = _metrics_row(name, scored)
        out = row if out is None else out.unionByName(row)
    rtrain, rtest = _rff(train, test, d)
    svm = LinearSVC(featuresCol="fvec", labelCol="label", regParam=1.0 / max(n, 1), maxIter=100).fit(rtrain)
    return out.unionByName(_metrics_row("svm_rbf", svm.transform(rtest)))


def gaussian_nb_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes with fixed priors 0.2 / 0.8, scored on the test reviews."""
    mat, terms = _Features(spark, data_dir).matrix()
    d = len(terms)
    train = mat.where("in_train")
    feats = [F.col("features")[j] for j in range(d)]
    stats = train.groupBy("liked").agg(*[F.avg(f).alias(f"m{j}") for j, f in enumerate(feats)],
                                       *[F.var_pop(f).alias(f"v{j}") for j, f in enumerate(feats)]).collect()
    overall = train.agg(*[F.var_pop(f).alias(f"v{j}") for j, f in enumerate(feats)]).first() if d else None
    eps = 1e-9 * max([overall[f"v{j}"] or 0.0 for j in range(d)] or [0.0])
    by = {r["liked"]: r for r in stats}
    logp = {}
    for c, prior in enumerate(FIXED_PRIORS):
        s = F.lit(math.log(prior))
        if c in by:
            for j in range(d):
                mu, var = by[c][f"m{j}"], (by[c][f"v{j}"] or 0.0) + eps
                if var <= 0:
                    continue
                s = s + F.lit(-0.5 * math.log(2 * math.pi * var)) - (F.col("features")[j] - F.lit(mu)) ** 2 / F.lit(
                    2 * var)
        logp[c] = s
    p1 = 1.0 / (1.0 + F.exp(logp[0] - logp[1]))
    test = mat.where(F.col("split") == "test")
    return test.select("review_id", p1.alias("p_positive"), F.when(p1 > 0.5, 1).otherwise(0).alias("prediction"),
                       F.col("liked").alias("label"))


FOREST_SPACE = {
    "feature_share": [0.4, 0.5],
    "max_depth": [None, 2, 6, 10],
    "min_impurity_decrease": [0.0, 0.01, 0.05, 0.1, 0.15, 0.2],
    "min_leaf_rows": [1, 2, 4, 6],
}
N_FOREST_SETTINGS = 14
N_FOLDS = 5
SEARCH_TREES = 100
FITS_AT_ONCE = 8


def _draw(space: dict, k: int, seed: int) -> list[dict]:
    keys = list(space)
    combos = [[]]
    for key in keys:
        combos = [c + [v] for c in combos for v in space[key]]
    picked = random.Random(seed).sample(combos, min(k, len(combos)))
    return [dict(zip(keys, c)) for c in picked]


def _with_folds(train: DataFrame) -> DataFrame:
    ranked = holdout_split(train, "review_id", 0.0, SEED, part_cols=["label"])
    return ranked.withColumn("fold", ((F.col("hash_rank") - 1) % N_FOLDS).cast("int"))


def _distinct_settings(settings: list[dict]) -> list[dict]:
    """Without a penalty its strength has no effect, so such settings stand once, without a strength."""
    plain = [s | {"c": None} if s.get("penalty") == "none" else s for s in settings]
    return list({json.dumps(s, sort_keys=True): s for s in plain}.values())


def _cross_validated(est, grid: list[dict], folded: DataFrame) -> list[float]:
    """Mean held-fold accuracy of each param map; fits run side by side."""
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")

    def score(params: dict, fold: int) -> float:
        model = est.fit(folded.where(F.col("fold") != fold), params)
        return evaluator.evaluate(model.transform(folded.where(F.col("fold") == fold)))

    with ThreadPool(FITS_AT_ONCE) as pool:
        # Each fit is wrapped by itself: threads that share a wrapped function share, and overwrite, the properties of their jobs.
        fits = [[pool.apply_async(inheritable_thread_target(folded.sparkSession)(score), (params, fold)) for fold in range(N_FOLDS)] for params in grid]
        return [sum(fit.get() for fit in folds) / N_FOLDS for folds in fits]


def _forest_scores(train: DataFrame) -> list[tuple[dict, float]]:
    """Every sampled forest setting with its mean accuracy over the held folds."""
    folded = materialize(_with_folds(train), "review-folds")
    settings = _draw(FOREST_SPACE, N_FOREST_SETTINGS, SEED)
    rf = RandomForestClassifier(featuresCol="fvec", labelCol="label", numTrees=SEARCH_TREES, seed=SEED)
    grid = []
    for s in settings:
        grid.append({rf.featureSubsetStrategy: str(s["feature_share"]),
                     rf.maxDepth: 30 if s["max_depth"] is None else s["max_depth"],
                     rf.minInfoGain: s["min_impurity_decrease"], rf.minInstancesPerNode: s["min_leaf_rows"]})
    return list(zip(settings, _cross_validated(rf, grid, folded)))


def random_search_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of 14 sampled forest settings; the best is flagged."""
    train, _, _ = _model_data(spark, data_dir)
    scored = _forest_scores(train)
    best = _best([score for _, score in scored])
    rows = [(i + 1, float(s["feature_share"]), s["max_depth"], float(s["min_impurity_decrease"]),
             int(s["min_leaf_rows"]), float(score), i == best) for i, (s, score) in enumerate(scored)]
    return spark.createDataFrame(rows, "setting_no int, feature_share double, max_depth int, "
                                       "min_impurity_decrease double, min_leaf_rows int, cv_accuracy double, "
                                       "best boolean")


def random_search_best_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best forest setting on all training rows; per-class report on the test set."""
    train, test, _ = _model_data(spark, data_dir)
    scored = _forest_scores(train)
    best = scored[_best([score for _, score in scored])][0]
    rf = RandomForestClassifier(featuresCol="fvec", labelCol="label", numTrees=SEARCH_TREES, seed=SEED,
                                featureSubsetStrategy=str(best["feature_share"]),
                                maxDepth=30 if best["max_depth"] is None else best["max_depth"],
                                minInfoGain=best["min_impurity_decrease"], minInstancesPerNode=best["min_leaf_rows"])
    judged = rf.fit(train).transform(test)
    return ev.classification_report(judged.select(F.col("label").cast("int").alias("label"),
                                                  F.col("prediction").cast("int").alias("prediction")))


NETWORK_SPACE = {
    "activation": ["identity", "logistic", "tanh", "relu"],
    "solver": ["sgd", "adam"],
    "penalty": [0.0001, 0.05],
    "learning_rate": ["constant", "adaptive"],
    "hidden_layers": [[10, 30, 10], [20]],
}
N_NETWORK_SETTINGS = 20
# First step of each solver.
STEPS = {"sgd": 0.01, "adam": 0.003}
NETWORK_EPOCHS = 60


def _network_settings() -> list[nw.Setting]:
    """Distinct sampled settings; the learning rate only counts for ``sgd``, so each network of ``adam`` stands once."""
    space = [s | {"learning_rate": s["learning_rate"] if s["solver"] == "sgd" else None} for s in _draw(NETWORK_SPACE, 1 << 20, SEED)]
    distinct = {json.dumps(s): s for s in space}
    return [nw.Setting(tuple(s["hidden_layers"]), s["activation"], s["solver"], s["penalty"], s["learning_rate"], STEPS[s["solver"]])
            for s in list(distinct.values())[:N_NETWORK_SETTINGS]]


def _network_scores(matrix: DataFrame) -> list[tuple[nw.Setting, float]]:
    """Every sampled setting with its mean accuracy over the held folds, which are the same for all."""
    train = _with_folds(matrix.where("in_train").withColumn("label", F.col("liked")))
    settings = _network_settings()
    _, history = nw.fit_networks(train, settings, held=range(N_FOLDS), epochs=NETWORK_EPOCHS, seed=SEED)
    scored = history.where(F.col("epoch") == NETWORK_EPOCHS).groupBy("setting").agg(F.coalesce(F.avg("held_accuracy"), F.lit(0.0)).alias("accuracy")).collect()
    accuracy = {row.setting: row.accuracy for row in scored}
    return [(setting, accuracy.get(i, 0.0)) for i, setting in enumerate(settings)]


def _best(scores: list[float]) -> int:
    """Index of the largest score, the first among equals."""
    return max(range(len(scores)), key=lambda i: (scores[i], -i))


def network_search_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of 20 sampled network settings; the best is flagged."""
    matrix, _ = _Features(spark, data_dir).matrix()
    scored = _network_scores(matrix)
    best = _best([score for _, score in scored])
    rows = [(i + 1, s.activation, s.solver, s.penalty, s.learning_rate, list(s.hidden), score, i == best) for i, (s, score) in enumerate(scored)]
    return spark.createDataFrame(rows, "setting_no int, activation string, solver string, penalty double, learning_rate string, "
                                       "hidden_layers array<int>, cv_accuracy double, best boolean")


def network_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best network setting on all training rows; per-class report on the test set."""
    matrix, _ = _Features(spark, data_dir).matrix()
    scored = _network_scores(matrix)
    setting = scored[_best([score for _, score in scored])][0]
    train = matrix.where("in_train").select("features", F.col("liked").alias("label"), F.lit(0).alias("fold"))
    networks, _ = nw.fit_networks(train, [setting], epochs=NETWORK_EPOCHS, seed=SEED)
    test = matrix.where(F.col("split") == "test").withColumn("probability", nw.network_probability(networks[0, -1]))
    return ev.classification_report(test.select(F.col("liked").alias("label"), (F.col("probability") > 0.5).cast("int").alias("prediction")))


FAMILY_SPACES = {
    "decision_tree": ({"max_depth": [None, 2, 3, 4, 6, 8, 10, 20]}, 5),
    "logistic": ({"penalty": ["l1", "l2", "elasticnet", "none"], "c": [0.01, 0.1, 1.0, 10.0, 100.0]}, 15),
}


def _family_grid(family: str, settings: list[dict], n: int):
    """One estimator per family and one param map per sampled setting."""
    if family == "decision_tree":
        est = DecisionTreeClassifier(featuresCol="fvec", labelCol="label", seed=SEED)
        return est, [{est.maxDepth: 30 if s["max_depth"] is None else s["max_depth"]} for s in settings]
    est = LogisticRegression(featuresCol="fvec", labelCol="label", standardization=False)
    mix = {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5, "none": 0.0}
    return est, [{est.regParam: 0.0 if s["penalty"] == "none" else 1.0 / (s["c"] * max(n, 1)),
                  est.elasticNetParam: mix[s["penalty"]]} for s in settings]


def random_search_all_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled settings of tree, logistic and network models, each scored by 5-fold CV accuracy."""
    matrix, _ = _Features(spark, data_dir).matrix()
    folded = materialize(_with_folds(_examples(matrix)[0]), "review-folds")
    n = folded.count()
    scored = {"network": [(setting._asdict(), score) for setting, score in _network_scores(matrix)]}
    for family, (space, k) in FAMILY_SPACES.items():
        settings = _distinct_settings(_draw(space, 1 << 20, SEED))[:k]
        est, grid = _family_grid(family, settings, n)
        scored[family] = list(zip(settings, _cross_validated(est, grid, folded)))
    rows = []
    for family, found in scored.items():
        best = _best([score for _, score in found])
        rows += [(family, i + 1, json.dumps(setting, sort_keys=True), score, i == best) for i, (setting, score) in enumerate(found)]
    return spark.createDataFrame(rows, "family string, setting_no int, params string, cv_accuracy double, "
                                       "best boolean")


OOB_STEP, OOB_MAX = 50, 500


def forest_oob_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag accuracy as the forest grows by 50 trees up to 500, each with its own bootstrap sample."""
    matrix, _ = _Features(spark, data_dir).matrix()
    train = matrix.where("in_train").select(F.col("review_id").alias("id"), F.col("liked").alias("label"), "features")
    return out_of_bag_accuracy(grown_forest(train, OOB_MAX, SEED), OOB_MAX, OOB_STEP, SEED)


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length in words."""
    labels = product_review_labels(spark, data_dir)
    words = F.size(F.filter(F.split(F.col("review_text"), r"\s+"), lambda w: w != ""))
    q = labels.select(words.alias("words")).agg(
        F.percentile_approx("words", LENGTH_QUANTILES, 10000).alias("q")).first()["q"]
    return spark.createDataFrame([(p, int(v)) for p, v in zip(LENGTH_QUANTILES, q)], "p double, words_at bigint")


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per product (1% relative standard error)."""
    raw = read_table(spark, data_dir, "product_reviews")
    return raw.groupBy("product_id").agg(F.approx_count_distinct("reviewer_id", rsd=0.01).alias("approx_reviewers"))

