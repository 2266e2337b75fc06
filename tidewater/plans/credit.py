"""Credit-risk jobs over ``credit_applicants``: repeatable train/test split,
feature vectors, a decision-tree default-risk model, scoring of new
applicants, and evaluation of scores and predictions.

Labelled rows have a CustomerID and a DefaultRisk label. Rows with null Income
are left out of fitting and scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import clean, ml
from tidewater.plans.tables import load
from tidewater.session import cut_lineage, run_location, table_location
from tidewater.sources.tables import table_overwrite

NUMERIC = ["Age", "Income", "YearsEmployed", "NumDefaultAccounts", "DebtToIncomeRatio"]
CATEGORICAL = ["EmploymentStatus", "CreditScore"]
LABEL = "DefaultRisk"
# Ordinal codes of the credit-score grades.
SCORE_CODES = {"Poor": 0, "Fair": 1, "Good": 2, "Excellent": 3}
# Stand-in score threshold for the evaluation jobs.
STAND_IN_THRESHOLD = 0.4


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "credit_applicants")


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("CustomerID").isNotNull() & F.col(LABEL).isNotNull())


def split_rows(df: DataFrame) -> DataFrame:
    return ml.hash_split(labelled(df), F.col("CustomerID"), 0.8, 42)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled applicant as 'train' (80%) or 'test' by a hash of its id."""
    return split_rows(_applicants(spark, data_dir)).select("CustomerID", "split")


_LABELLED = "credit_applicants WHERE CustomerID IS NOT NULL AND DefaultRisk IS NOT NULL"
_SPLIT_EXPR = (
    "CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(CustomerID AS VARCHAR)), 1, 8)) AS UBIGINT)"
    " / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END"
)

TRAIN_TEST_SPLIT_SQL = f"SELECT CustomerID, {_SPLIT_EXPR} AS split FROM {_LABELLED}"


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features plus category indices learned on training rows, as one
    array of doubles per labelled applicant with an income."""
    from pyspark.ml import Pipeline

    rows = split_rows(_applicants(spark, data_dir))
    # categories are learned from every training row; only rows with an income
    # can be assembled into a vector
    model = Pipeline(stages=ml.feature_pipeline(CATEGORICAL, NUMERIC)).fit(rows.where(F.col("split") == "train"))
    out = ml.feature_arrays(model.transform(rows.where(F.col("Income").isNotNull())))
    return out.select("CustomerID", "split", "features", LABEL)


FEATURE_VECTORS_SQL = f"""
WITH s AS (SELECT *, {_SPLIT_EXPR} AS split FROM {_LABELLED}),
e AS (SELECT EmploymentStatus AS v, row_number() OVER (ORDER BY count(*) DESC, EmploymentStatus) - 1 AS i
      FROM s WHERE split = 'train' AND EmploymentStatus IS NOT NULL GROUP BY 1),
c AS (SELECT CreditScore AS v, row_number() OVER (ORDER BY count(*) DESC, CreditScore) - 1 AS i
      FROM s WHERE split = 'train' AND CreditScore IS NOT NULL GROUP BY 1)
SELECT s.CustomerID, s.split,
       [CAST(Age AS DOUBLE), CAST(Income AS DOUBLE), CAST(YearsEmployed AS DOUBLE),
        CAST(NumDefaultAccounts AS DOUBLE), DebtToIncomeRatio,
        CAST(coalesce(e.i, (SELECT count(*) FROM e)) AS DOUBLE),
        CAST(coalesce(c.i, (SELECT count(*) FROM c)) AS DOUBLE)] AS features,
       s.DefaultRisk
FROM s LEFT JOIN e ON s.EmploymentStatus = e.v LEFT JOIN c ON s.CreditScore = c.v
WHERE s.Income IS NOT NULL
"""


def fit_risk_tree(train: DataFrame):
    return ml.fit_decision_tree(train, CATEGORICAL, NUMERIC, LABEL, max_depth=5, min_instances=1, seed=42)


def risk_tree_model(spark: SparkSession, data_dir: str):
    rows = split_rows(_applicants(spark, data_dir)).where(F.col("Income").isNotNull())
    return fit_risk_tree(rows.where(F.col("split") == "train")), rows


def risk_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default-risk tree on training applicants, save it, score the
    held-out ones and store their ROC AUC, accuracy and confusion counts in the
    ``credit_tree_metrics`` table."""
    model, rows = risk_tree_model(spark, data_dir)
    model.write().save(run_location(spark, "credit_risk_tree_model"))
    # scored once, for the result and for each of its measures
    scored = cut_lineage(ml.score_rows(model, rows.where(F.col("split") == "test")).select(
        "CustomerID", LABEL, "prediction", "probability"
    ))
    auc = ml.binary_auc(scored, LABEL, "probability").select("roc_auc")
    rates = ml.binary_rates(scored, LABEL, "prediction").select(
        "tn", "fp", "fn", "tp", F.try_divide(F.col("tn") + F.col("tp"), F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("accuracy")
    )
    table_overwrite(auc.crossJoin(rates), table_location(spark, "credit_tree_metrics", data_dir))
    return scored


def score_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score applicants with neither id nor label using a tree fitted on all
    labelled applicants."""
    apps = _applicants(spark, data_dir)
    train = labelled(apps).where(F.col("Income").isNotNull())
    model = fit_risk_tree(train)
    new = apps.where(F.col("CustomerID").isNull() & F.col(LABEL).isNull() & F.col("Income").isNotNull())
    return ml.score_rows(model, new).select("Age", "Income", "DebtToIncomeRatio", "prediction", "probability")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named importances above zero of the fitted default-risk tree."""
    model, _ = risk_tree_model(spark, data_dir)
    return spark.createDataFrame(ml.feature_importances(model), "feature string, importance double")


def tree_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count, depth and the split rules of the fitted default-risk tree."""
    model, _ = risk_tree_model(spark, data_dir)
    tree = model.stages[-1]
    return spark.createDataFrame(
        [(int(tree.numNodes), int(tree.depth), tree.toDebugString)],
        "num_nodes int, depth int, rules string",
    )


def score_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-score grade as an ordinal code; unlisted grades give null."""
    return _applicants(spark, data_dir).select(
        "CustomerID", "CreditScore", clean.map_values("CreditScore", SCORE_CODES, "int").alias("score_code")
    )


SCORE_RECODE_SQL = """
SELECT CustomerID, CreditScore,
       CAST(CASE CreditScore WHEN 'Poor' THEN 0 WHEN 'Fair' THEN 1 WHEN 'Good' THEN 2 WHEN 'Excellent' THEN 3 END AS INTEGER) AS score_code
FROM credit_applicants
"""


def stand_in_scores(df: DataFrame) -> DataFrame:
    """Labelled rows with score = DebtToIncomeRatio and prediction = score > 0.4."""
    return labelled(df).select(
        F.col(LABEL).alias("label"),
        F.col("DebtToIncomeRatio").alias("score"),
        (F.col("DebtToIncomeRatio") > STAND_IN_THRESHOLD).cast("int").alias("prediction"),
    )


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas of the stand-in score against the default label."""
    return ml.binary_auc(stand_in_scores(_applicants(spark, data_dir)), "label", "score")


_SCORED = f"(SELECT DefaultRisk AS label, DebtToIncomeRatio AS score, CAST(DebtToIncomeRatio > 0.4 AS INTEGER) AS prediction FROM {_LABELLED})"

AUC_SQL = f"""
WITH t AS {_SCORED},
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM t GROUP BY score),
c AS (SELECT score, pos, neg,
             sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
      FROM g),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g),
pts AS (SELECT tp / P AS r, tp / (tp + fp) AS p,
               lag(tp / P, 1, 0) OVER (ORDER BY score DESC) AS r0,
               lag(tp / (tp + fp)) OVER (ORDER BY score DESC) AS p0, pos, neg, fp, N
        FROM c, tot)
SELECT CASE WHEN P > 0 AND N > 0 THEN
         (SELECT sum(pos * ((N - fp) + 0.5 * neg)) FROM pts) / (P * N) END AS roc_auc,
       CASE WHEN P > 0 AND N > 0 THEN
         (SELECT sum((r - r0) * (p + coalesce(p0, p)) / 2) FROM pts) END AS pr_auc
FROM tot
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applicants per (actual, predicted) label of the stand-in score."""
    return ml.confusion_counts(stand_in_scores(_applicants(spark, data_dir)), "label", "prediction")


CONFUSION_MATRIX_SQL = f"SELECT label, prediction, CAST(count(*) AS BIGINT) AS n FROM {_SCORED} GROUP BY 1, 2"


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN, TP, precision, recall and specificity of the stand-in score."""
    return ml.binary_rates(stand_in_scores(_applicants(spark, data_dir)), "label", "prediction")


BINARY_RATES_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
                  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
                  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
                  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM {_SCORED})
SELECT CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
       tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall, tn / NULLIF(tn + fp, 0) AS specificity
FROM c
"""


def multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and label-weighted precision, recall and F1 of the stand-in score."""
    return ml.multiclass_metrics(stand_in_scores(_applicants(spark, data_dir)), "label", "prediction")


MULTICLASS_METRICS_SQL = f"""
WITH t AS {_SCORED},
lab AS (SELECT label AS c, count(*) AS n_c, count(*) FILTER (WHERE prediction = label) AS tp FROM t GROUP BY label),
pr AS (SELECT prediction AS c, count(*) AS pred_c FROM t GROUP BY prediction),
m AS (SELECT lab.n_c, lab.tp, CASE WHEN coalesce(pr.pred_c, 0) > 0 THEN lab.tp / pr.pred_c ELSE 0 END AS p,
             lab.tp / lab.n_c AS r FROM lab LEFT JOIN pr ON lab.c = pr.c),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1,
             n_c / (SELECT sum(n_c) FROM m) AS w FROM m)
SELECT sum(tp) / sum(n_c) AS accuracy, sum(w * p) AS weighted_precision, sum(w * r) AS weighted_recall,
       sum(w * f1) AS weighted_f1 FROM f
"""
