"""Evaluation jobs over the ``scored_examples`` table (score, 0/1 label)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import evaluation as ev
from sparkmine.sources.tables import read_table

# False-positive-rate ranges of the partial-AUC report.
FPR_RANGES = [(0.0, 1.0), (0.0, 0.4), (0.0, 0.75), (0.25, 0.75)]

_SCORED = "WITH s AS (SELECT score, label FROM scored_examples WHERE score IS NOT NULL)"

_COUNTS = """
count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
count(*) FILTER (WHERE label <> 1 AND prediction = 0) AS tn,
count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
"""

_CUT = _SCORED + ", p AS (SELECT label, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM s)"

THRESHOLD_SWEEP_SQL = _SCORED + """,
b AS (SELECT max(score) AS hi, min(score) AS lo,
             count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N FROM s),
grid AS (
  SELECT CAST(r.k AS INTEGER) AS k, (hi + CAST(0.01 AS DOUBLE)) - CAST(r.k AS DOUBLE) * CAST(0.01 AS DOUBLE) AS t, lo
  FROM b, range(0, CAST(ceil((hi - lo) / 0.01) + 10 AS BIGINT)) r(k)
),
c AS (
  SELECT g.k, g.t,
         count(*) FILTER (WHERE s.score >= g.t AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= g.t AND s.label <> 1) AS fp
  FROM grid g, s WHERE g.t > g.lo - CAST(0.01 AS DOUBLE) GROUP BY g.k, g.t
)
SELECT k, t AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(N - fp AS BIGINT) AS tn, CAST(P - tp AS BIGINT) AS fn,
       CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr
FROM c, b
"""

PARTIAL_AUC_SQL = f"""
WITH sw AS ({THRESHOLD_SWEEP_SQL}),
r(min_fpr, max_fpr) AS (VALUES {", ".join(f"({a}::DOUBLE, {b}::DOUBLE)" for a, b in FPR_RANGES)}),
kept AS (SELECT r.min_fpr, r.max_fpr, sw.k, sw.tpr, sw.fpr FROM r JOIN sw ON sw.fpr BETWEEN r.min_fpr AND r.max_fpr),
seg AS (SELECT min_fpr, max_fpr,
          (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS a
        FROM kept WINDOW w AS (PARTITION BY min_fpr, max_fpr ORDER BY k))
SELECT r.min_fpr, r.max_fpr, coalesce((SELECT sum(a) FROM seg WHERE seg.min_fpr = r.min_fpr
                                       AND seg.max_fpr = r.max_fpr), 0.0) AS auc
FROM r
"""

PRECISION_BAND_SQL = f"""
SELECT k, threshold, precision, accuracy FROM (
  SELECT k, threshold,
         CASE WHEN tp + fp = 0 THEN 1.0 ELSE tp / (tp + fp) END AS precision,
         (tp + tn) / (tp + fp + tn + fn) AS accuracy
  FROM ({THRESHOLD_SWEEP_SQL}) sw
) WHERE precision >= 0.90 AND precision < 0.91
"""

ROC_CURVE_POINTS_SQL = _SCORED + """,
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N FROM s),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY score)
SELECT score,
       CASE WHEN P > 0 THEN sum(pos) OVER (ORDER BY score DESC) / P END AS tpr,
       CASE WHEN N > 0 THEN sum(neg) OVER (ORDER BY score DESC) / N END AS fpr
FROM g, t
"""

ROC_EXACT_AUC_SQL = _SCORED + """,
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY score),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS below FROM g)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_pos, CAST(coalesce(sum(neg), 0) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg * 0.5)) / (sum(pos) * sum(neg)) END AS auc
FROM c
"""

BINARY_METRICS_SQL = _CUT + f""",
c AS (SELECT {_COUNTS} FROM p)
SELECT CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0
            THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc
FROM c
"""

CONFUSION_MATRIX_SQL = _CUT + """,
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, prediction))
SELECT cells.label, cells.prediction,
       CAST((SELECT count(*) FROM p WHERE p.label = cells.label AND p.prediction = cells.prediction) AS BIGINT) AS n
FROM cells
"""

CLASSIFICATION_REPORT_SQL = _CUT + f""",
c AS (SELECT {_COUNTS} FROM p),
m AS (SELECT
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
  tp + fn AS s1, tn + fp AS s0, tp + tn AS ok FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
               CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0, s0 + s1 AS n FROM m)
SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN ok / n ELSE 0 END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (f1_0 * s0 + f1_1 * s1) / n ELSE 0 END, CAST(n AS BIGINT) FROM f
"""

LOG_LOSS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n,
       -avg(label * ln(score + 1e-5) + (1 - label) * ln(1 - score + 1e-5)) AS log_loss
FROM scored_examples WHERE score IS NOT NULL AND score BETWEEN 0 AND 1
"""


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_examples").select("example_id", "score", "label")


def _cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.with_prediction(_scored(spark, data_dir).where(F.col("score").isNotNull()))


def roc_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates at thresholds stepping down by 0.01."""
    return ev.threshold_sweep(_scored(spark, data_dir))


def partial_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the swept ROC points in four false-positive-rate ranges."""
    return ev.partial_auc(roc_threshold_sweep(spark, data_dir), FPR_RANGES)


def precision_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swept thresholds with precision in [0.90, 0.91), with accuracy."""
    return ev.precision_band(roc_threshold_sweep(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve, one point per distinct score."""
    return ev.roc_curve(_scored(spark, data_dir))


def roc_exact_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area, tied scores counting one half."""
    return ev.exact_auc(_scored(spark, data_dir))


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from fine score histograms (bounded work after one pass)."""
    return ev.histogram_auc(_scored(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and hard AUC at a 0.5 cut."""
    return ev.binary_metrics(_cut(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """2 x 2 counts of label by prediction at a 0.5 cut."""
    return ev.confusion_matrix(_cut(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support at a 0.5 cut."""
    return ev.classification_report(_cut(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of scores in [0, 1], 1e-5 added inside the logs."""
    return ev.log_loss(_scored(spark, data_dir))
