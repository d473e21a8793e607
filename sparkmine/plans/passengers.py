"""Passenger-survival jobs over the ``passengers`` manifests (train and test)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import features as fx
from sparkmine.operators import models as md
from sparkmine.operators import networks as nw
from sparkmine.operators import profiling as pf
from sparkmine.operators.ordering import backfill
from sparkmine.operators.sampling import holdout_split
from sparkmine.session import fresh_path, materialize
from sparkmine.sources.tables import read_table

# Declared schema of the passenger table, in column order.
PASSENGER_COLUMNS = [
    ("row_id", "bigint"), ("manifest", "string"), ("pclass", "int"), ("survived", "int"), ("name", "string"),
    ("sex", "string"), ("age", "double"), ("sibsp", "int"), ("parch", "int"), ("ticket", "string"),
    ("fare", "double"), ("cabin", "string"), ("embarked", "string"), ("boat", "string"), ("body", "double"),
    ("home_dest", "string"),
]
NUMERIC_COLUMNS = ["pclass", "survived", "age", "sibsp", "parch", "fare", "body"]
GROUP_FEATURES = ["travel_size", "travel_type", "title_group", "age_bin"]
VALUE_COUNT_COLUMNS = ["embarked", "sex", "survived"]
SPLIT_SEED = 42
VALIDATION_SHARE = 0.2
FARE_CORRELATION_MIN = 0.25

_VALID = ("manifest IN ('train', 'test') AND pclass IN (1, 2, 3) AND survived IN (0, 1) "
          "AND (age IS NULL OR age >= 0) AND (fare IS NULL OR fare >= 0)")

PASSENGER_INGEST_SQL = f"""
SELECT DISTINCT {", ".join(c for c, _ in PASSENGER_COLUMNS)} FROM passengers WHERE {_VALID}
"""

_TRAIN = f"(SELECT * FROM ({PASSENGER_INGEST_SQL}) WHERE manifest = 'train')"

PASSENGER_TRAIN_VALIDATION_SPLIT_SQL = f"""
WITH r AS (SELECT row_id, row_number() OVER (ORDER BY md5('{SPLIT_SEED}:' || CAST(row_id AS VARCHAR))) AS rn,
                  count(*) OVER () AS n FROM {_TRAIN})
SELECT row_id, CASE WHEN rn <= ceil({VALIDATION_SHARE} * n) THEN 'validation' ELSE 'fit' END AS split FROM r
"""

PASSENGER_IMPUTED_SQL = f"""
WITH p AS ({PASSENGER_INGEST_SQL}),
m AS (SELECT avg(age) AS mean_age, avg(fare) AS mean_fare FROM p WHERE manifest = 'train')
SELECT row_id, manifest, coalesce(age, mean_age) AS age, coalesce(fare, mean_fare) AS fare,
       coalesce(embarked, first_value(embarked IGNORE NULLS) OVER (
         PARTITION BY manifest ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS embarked
FROM p, m
"""

_TITLE_REST = "substr(name, strpos(name, ', ') + 2)"
PASSENGER_FEATURES_SQL = f"""
WITH p AS ({PASSENGER_INGEST_SQL}), i AS ({PASSENGER_IMPUTED_SQL}),
g AS (SELECT manifest, ticket, count(DISTINCT name) AS s FROM p GROUP BY manifest, ticket),
b AS (
  SELECT p.row_id, p.manifest, i.age, i.fare, p.sibsp, p.parch, p.name,
    CASE WHEN g.s = 1 THEN 'a. alone' WHEN g.s = 2 THEN 'b. 2 ppl' WHEN g.s = 3 THEN 'c. 3 ppl'
         WHEN g.s = 4 THEN 'd. 4 ppl' WHEN g.s >= 5 THEN 'e. 5+ ppl' END AS size0
  FROM p JOIN i ON p.row_id = i.row_id LEFT JOIN g ON p.manifest = g.manifest AND p.ticket = g.ticket
),
c AS (
  SELECT *,
    CASE WHEN size0 = 'a. alone' AND sibsp = 1 THEN 'b. 2 ppl'
         WHEN size0 = 'a. alone' AND sibsp = 2 THEN 'c. 3 ppl'
         WHEN size0 = 'a. alone' AND sibsp = 4 THEN 'e. 5+ ppl'
         WHEN size0 = 'b. 2 ppl' AND sibsp = 2 THEN 'c. 3 ppl'
         WHEN size0 = 'b. 2 ppl' AND sibsp = 3 THEN 'd. 4 ppl'
         WHEN size0 = 'c. 3 ppl' AND sibsp = 3 THEN 'd. 4 ppl'
         ELSE size0 END AS travel_size,
    CASE WHEN strpos(name, ', ') > 0 AND strpos({_TITLE_REST}, '.') > 0
         THEN substr({_TITLE_REST}, 1, strpos({_TITLE_REST}, '.') - 1) END AS title
  FROM b
)
SELECT row_id, manifest,
  CASE WHEN age > 13 AND age <= 28 THEN 'b. (13,28]' WHEN age > 28 AND age <= 44 THEN 'c. (28,44]'
       WHEN age > 44 THEN 'd. (44,80]' END AS age_bin,
  CASE WHEN fare = 0 THEN 0 WHEN fare < 48 THEN 1 WHEN fare >= 48 THEN 2 END AS fare_bin,
  travel_size,
  CASE WHEN travel_size = 'a. alone' THEN 'a. alone' WHEN sibsp + parch > 1 THEN 'b. with family'
       WHEN sibsp + parch = 1 THEN 'c. with friend' END AS travel_type,
  title,
  CASE WHEN title IN ('Mr', 'Miss', 'Mrs', 'Master') THEN title ELSE 'other' END AS title_group
FROM c
"""

PASSENGER_MISSING_REPORT_SQL = f"""
WITH t AS {_TRAIN},
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) - count({c}) AS m, count(*) AS n FROM t"
                          for c, _ in PASSENGER_COLUMNS)})
SELECT column_name, CAST(m AS BIGINT) AS n_missing, round_even(100.0 * m / n, 2) AS pct_missing FROM c WHERE m > 0
"""

PASSENGER_PROFILE_SQL = f"""
WITH t AS ({PASSENGER_INGEST_SQL})
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, '{ty}' AS data_type, CAST(count({c}) AS BIGINT) AS n_non_null, "
                    f"CAST(count(*) AS BIGINT) AS n_rows FROM t" for c, ty in PASSENGER_COLUMNS)}
"""


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop({a}) FILTER (WHERE {both}) > 0 AND var_pop({b}) FILTER (WHERE {both}) > 0 "
            f"THEN corr({a}, {b}) FILTER (WHERE {both}) END AS r FROM t")


PASSENGER_CORRELATIONS_SQL = f"""
WITH t AS {_TRAIN}
{" UNION ALL ".join(_corr_sql(a, b) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)}
"""

FARE_CORRELATED_FEATURES_SQL = f"""
SELECT col_a AS column_name, r FROM ({PASSENGER_CORRELATIONS_SQL}) c
WHERE col_b = 'fare' AND abs(r) >= {FARE_CORRELATION_MIN}
"""

PASSENGER_VALUE_COUNTS_SQL = f"""
WITH t AS {_TRAIN},
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM t WHERE {c} IS NOT NULL"
                          for c in VALUE_COUNT_COLUMNS)})
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM v GROUP BY column_name, value
"""

AGE_HISTOGRAM_BY_CLASS_SQL = f"""
WITH p AS (SELECT pclass, age FROM {_TRAIN} WHERE age IS NOT NULL),
r AS (SELECT pclass, min(age) AS lo, max(age) AS hi FROM p GROUP BY pclass),
b AS (SELECT p.pclass, CASE WHEN hi = lo THEN 0 ELSE least(floor((age - lo) / ((hi - lo) / 10)), 9) END AS bin
      FROM p JOIN r ON p.pclass = r.pclass),
c AS (SELECT pclass, bin, count(*) AS n FROM b GROUP BY pclass, bin),
g AS (SELECT pclass, lo, hi, unnest(range(0, 10)) AS bin FROM r)
SELECT g.pclass, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 10) AS bin_lo,
       lo + (g.bin + 1) * ((hi - lo) / 10) AS bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g.pclass = c.pclass AND g.bin = c.bin
"""

SURVIVAL_BY_GROUP_SQL = f"""
WITH f AS ({PASSENGER_FEATURES_SQL}), p AS ({PASSENGER_INGEST_SQL}),
t AS (SELECT f.*, CAST(p.survived AS DOUBLE) AS y FROM f JOIN p ON f.row_id = p.row_id WHERE f.manifest = 'train'),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value, y FROM t" for c in GROUP_FEATURES)})
SELECT feature, value, CAST(count(y) AS BIGINT) AS n, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
       quantile_cont(y, 0.25) AS q25, quantile_cont(y, 0.5) AS q50, quantile_cont(y, 0.75) AS q75, max(y) AS max
FROM l WHERE value IS NOT NULL GROUP BY feature, value
"""

# Raw model features: name, Spark expression over the joined feature rows, DuckDB expression.
_RAW_FEATURES = [
    ("pclass", "CAST(pclass AS DOUBLE)"),
    ("sex_male", "CASE WHEN sex = 'male' THEN 1.0 ELSE 0.0 END"),
    ("embarked_q", "CASE WHEN embarked = 'Q' THEN 1.0 ELSE 0.0 END"),
    ("embarked_s", "CASE WHEN embarked = 'S' THEN 1.0 ELSE 0.0 END"),
    ("fare_bin", "CAST(fare_bin AS DOUBLE)"),
    ("age_b", "CASE WHEN age_bin = 'b. (13,28]' THEN 1.0 ELSE 0.0 END"),
    ("age_c", "CASE WHEN age_bin = 'c. (28,44]' THEN 1.0 ELSE 0.0 END"),
    ("size_a", "CASE WHEN travel_size = 'a. alone' THEN 1.0 ELSE 0.0 END"),
    ("size_b", "CASE WHEN travel_size = 'b. 2 ppl' THEN 1.0 ELSE 0.0 END"),
    ("size_c", "CASE WHEN travel_size = 'c. 3 ppl' THEN 1.0 ELSE 0.0 END"),
    ("size_d", "CASE WHEN travel_size = 'd. 4 ppl' THEN 1.0 ELSE 0.0 END"),
    ("size_e", "CASE WHEN travel_size = 'e. 5+ ppl' THEN 1.0 ELSE 0.0 END"),
    ("title_other", "CASE WHEN title_group = 'other' THEN 1.0 ELSE 0.0 END"),
]

_RAW_SQL = f"""
SELECT p.row_id, p.manifest, p.survived, {", ".join(f"{e} AS {n}" for n, e in _RAW_FEATURES)}
FROM ({PASSENGER_INGEST_SQL}) p JOIN ({PASSENGER_IMPUTED_SQL}) i ON p.row_id = i.row_id
JOIN ({PASSENGER_FEATURES_SQL}) f ON p.row_id = f.row_id
"""

PASSENGER_MODEL_MATRIX_SQL = f"""
WITH r AS (SELECT p.row_id, p.manifest, p.survived, p.pclass, p.sex, i.embarked, f.fare_bin, f.age_bin,
                  f.travel_size, f.title_group
           FROM ({PASSENGER_INGEST_SQL}) p JOIN ({PASSENGER_IMPUTED_SQL}) i ON p.row_id = i.row_id
           JOIN ({PASSENGER_FEATURES_SQL}) f ON p.row_id = f.row_id),
x AS (SELECT row_id, manifest, survived, {", ".join(f"{e} AS {n}" for n, e in _RAW_FEATURES)} FROM r),
s AS (SELECT {", ".join(f"min({n}) AS lo_{n}, max({n}) AS hi_{n}" for n, _ in _RAW_FEATURES)} FROM x
      WHERE manifest = 'train')
SELECT row_id, manifest,
  [{", ".join(f"({n} - lo_{n}) / CASE WHEN hi_{n} = lo_{n} THEN 1.0 ELSE hi_{n} - lo_{n} END" for n, _ in _RAW_FEATURES)}]
  AS features, survived AS label
FROM x, s
"""


def _ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "passengers").select(*[F.col(c).cast(t).alias(c) for c, t in PASSENGER_COLUMNS])
    reason = (F.when(~F.col("manifest").isin("train", "test") | F.col("manifest").isNull(), F.lit("bad manifest"))
              .when(~F.col("pclass").isin(1, 2, 3) | F.col("pclass").isNull(), F.lit("bad pclass"))
              .when(~F.col("survived").isin(0, 1) | F.col("survived").isNull(), F.lit("bad survived"))
              .when(F.col("age") < 0, F.lit("negative age"))
              .when(F.col("fare") < 0, F.lit("negative fare")))
    return raw.dropDuplicates(["row_id"]).withColumn("reason", reason)


def passenger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid passenger (repeated deliveries collapsed), all source columns."""
    return _ingest_records(spark, data_dir).where(F.col("reason").isNull()).drop("reason")


def passenger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid passenger rows with the reason they were set aside."""
    return _ingest_records(spark, data_dir).where(F.col("reason").isNotNull())


def write_passengers(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Job: write the valid passenger table and the quarantine."""
    passenger_ingest(spark, data_dir).write.mode("errorifexists").parquet(f"{out_dir}/passengers")
    passenger_quarantine(spark, data_dir).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_ingest(spark, data_dir).where(F.col("manifest") == "train")


def passenger_train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 fit/validation split of the training manifest by seeded hash rank, exact sizes."""
    split = holdout_split(_train(spark, data_dir).select("row_id"), "row_id", VALIDATION_SHARE, SPLIT_SEED,
                          round_up=True, held="validation", rest="fit")
    return split.select("row_id", "split")


def passenger_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-mean age and fare for nulls; null port from the next known port per manifest."""
    p = passenger_ingest(spark, data_dir)
    means = fx.column_means(p.where(F.col("manifest") == "train"), ["age", "fare"])
    filled = fx.impute_constant(p.select("row_id", "manifest", "age", "fare", "embarked"), means)
    return backfill(filled, "embarked", "row_id", ["manifest"])


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = passenger_ingest(spark, data_dir)
    imp = passenger_imputed(spark, data_dir).select("row_id", F.col("age").alias("age_i"),
                                                      F.col("fare").alias("fare_i"), F.col("embarked").alias("emb_i"))
    sized = fx.distinct_members(p, ["manifest", "ticket"], "name", "n_names")
    size = fx.correct_travel_size(fx.group_size_label(F.col("n_names")), F.col("sibsp"))
    title = fx.passenger_title(F.col("name"))
    return (sized.join(imp, "row_id")
            .select("*", fx.bin_age(F.col("age_i")).alias("age_bin"), fx.bin_fare(F.col("fare_i")).alias("fare_bin"),
                    size.alias("travel_size"), title.alias("title"))
            .withColumn("travel_type", fx.travel_type(F.col("travel_size"), F.col("sibsp"), F.col("parch")))
            .withColumn("title_group", fx.title_group(F.col("title"))))


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and fare bins, corrected travel-group size, travel type, title and title group."""
    return _features(spark, data_dir).select("row_id", "manifest", "age_bin", "fare_bin", "travel_size",
                                             "travel_type", "title", "title_group")


def passenger_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled feature vector per passenger, ranges from the training manifest."""
    f = _features(spark, data_dir).withColumn("embarked", F.col("emb_i"))
    raw = f.select("row_id", "manifest", F.col("survived").alias("label"),
                   *[F.expr(e).alias(n) for n, e in _RAW_FEATURES])
    names = [n for n, _ in _RAW_FEATURES]
    raw = materialize(raw, "passenger-raw-features")
    ranges = fx.fit_ranges(raw.where(F.col("manifest") == "train"), names)
    scaled = [fx.min_max_scale(F.col(n), *ranges[n]) for n in names]
    return raw.select("row_id", "manifest", F.array(*scaled).alias("features"), "label")


def passenger_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per training-manifest column that has nulls."""
    return pf.missing_report(_train(spark, data_dir))


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count per passenger column, with the row count."""
    return pf.profile(passenger_ingest(spark, data_dir), dict(PASSENGER_COLUMNS))


def passenger_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric training columns."""
    return pf.correlation_matrix(_train(spark, data_dir), NUMERIC_COLUMNS)


def fare_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with |r| >= 0.25 against fare."""
    c = passenger_correlations(spark, data_dir)
    return (c.where((F.col("col_b") == "fare") & (F.abs("r") >= FARE_CORRELATION_MIN))
            .select(F.col("col_a").alias("column_name"), "r"))


def passenger_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each port, sex and survival value on the training manifest."""
    return pf.value_counts(_train(spark, data_dir), VALUE_COUNT_COLUMNS)


def age_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width age bins per class, each over the class's own age range."""
    return pf.histogram_by(_train(spark, data_dir), "pclass", "age", 10)


def survival_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the survival label within each engineered group value (training manifest)."""
    f = _features(spark, data_dir).where(F.col("manifest") == "train")
    return pf.describe_by(f, GROUP_FEATURES, "survived")


def cluster_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested age and fare edges from Euclidean k-means on (value, survived).

    MLlib k-means runs until no centre moves; members are then reported per
    cluster with the range of the feature.
    """
    p = passenger_ingest(spark, data_dir).select("row_id", "survived")
    imp = materialize(passenger_imputed(spark, data_dir).where(F.col("manifest") == "train").join(p, "row_id"),
                      "passenger-binning-input")
    out = None
    for feature, k in (("age", 4), ("fare", 3)):
        pts = (imp.where(F.col(feature).isNotNull() & F.col("survived").isNotNull())
               .select(F.col(feature).alias("x"), md.array_to_vector(F.array(
                   F.col(feature).cast("double"), F.col("survived").cast("double"))).alias("v")))
        model = KMeans(k=k, seed=SPLIT_SEED, featuresCol="v", maxIter=1000, tol=0.0).fit(pts)
        part = (model.transform(pts).groupBy(F.col("prediction").cast("int").alias("cluster"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("min_value"), F.max("x").alias("max_value"))
                .select(F.lit(feature).alias("feature"), "cluster", "n", "min_value", "max_value"))
        out = part if out is None else out.unionByName(part)
    return out


def _fit_logistic(spark: SparkSession, data_dir: str):
    m = passenger_model_matrix(spark, data_dir)
    return md.fit_logistic(m.where(F.col("manifest") == "train"), c=1.0), m


def passenger_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-manifest survival probabilities from an L2 logistic regression (C = 1)."""
    model, m = _fit_logistic(spark, data_dir)
    return md.score_probability(model, m.where(F.col("manifest") == "test"), ["row_id"]).join(
        m.select("row_id", "label"), "row_id")


def passenger_logistic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test accuracy of the logistic model, in percent (2 decimals)."""
    model, m = _fit_logistic(spark, data_dir)
    scored = md.score_probability(model, m, ["manifest", "label"])
    return (scored.groupBy("manifest")
            .agg(F.round(F.avg((F.col("prediction") == F.col("label")).cast("double")) * 100, 2)
                 .alias("accuracy_pct")))


def fit_gradient_descent(spark: SparkSession, data_dir: str, steps: int = 10_000):
    """Weights (bias first) and per-step losses of full-batch descent at rate 0.05."""
    m = passenger_model_matrix(spark, data_dir)
    return md.gradient_descent_logistic(m.where(F.col("manifest") == "train"), rate=0.05, steps=steps)


def passenger_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss after each of 10,000 full-batch gradient steps."""
    _, losses = fit_gradient_descent(spark, data_dir)
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(losses)], "step int, loss double")


def passenger_logistic_gd_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final gradient-descent weights, bias first, beside the accuracy on training and test passengers."""
    m = passenger_model_matrix(spark, data_dir)
    schema = "position int, weight double, train_accuracy double, test_accuracy double"
    if m.where(F.col("manifest") == "train").isEmpty():
        return spark.createDataFrame([], schema)
    theta, _ = fit_gradient_descent(spark, data_dir)
    right = (F.when(md.logistic_probability("features", theta) > 0.5, 1).otherwise(0) == F.col("label")).cast("double")
    share = m.agg(*[F.avg(F.when(F.col("manifest") == name, right)) for name in ("train", "test")]).first()
    return spark.createDataFrame([(i, float(w), *share) for i, w in enumerate(theta)], schema)


SURVIVAL_NETWORK = nw.Setting(hidden=(64, 32))


def _survival_network(matrix: DataFrame):
    """A 64-32 network trained on the training manifest in mini-batches of 64, and its history by epoch."""
    train = matrix.where(F.col("manifest") == "train").withColumn("fold", F.lit(0))
    networks, history = nw.fit_networks(train, [SURVIVAL_NETWORK], epochs=100, batch=64, seed=SPLIT_SEED)
    return networks[0, -1], history


def passenger_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-manifest survival probabilities from a 64-32 dense network."""
    matrix = passenger_model_matrix(spark, data_dir)
    network, _ = _survival_network(matrix)
    scored = matrix.where(F.col("manifest") == "test").withColumn("probability", nw.network_probability(network))
    return scored.select("row_id", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"), "label")


def passenger_mlp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss and accuracy of the dense network after each epoch."""
    _, history = _survival_network(passenger_model_matrix(spark, data_dir))
    return history.select("epoch", "loss", "accuracy")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test passengers, save the model, load it back, score again."""
    model, m = _fit_logistic(spark, data_dir)
    test = m.where(F.col("manifest") == "test")
    before = md.score_probability(model, test, ["row_id"]).select("row_id",
                                                                   F.col("probability").alias("probability_before"))
    path = fresh_path(spark, "passenger-logistic-model")
    model.write().save(path)
    loaded = LogisticRegressionModel.load(path)
    after = md.score_probability(loaded, test, ["row_id"]).select("row_id",
                                                                   F.col("probability").alias("probability_after"))
    return before.join(after, "row_id")
