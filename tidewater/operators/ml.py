"""Binary classification: repeatable splits, category encoding, feature
vectors, decision trees and tuned logistic regression, scoring, and evaluation.

Model fitting uses Spark MLlib. Evaluation is computed exactly with DataFrame
aggregates: every metric comes from counts per (label, prediction) or per
distinct score, so the work is a map-side combined aggregate whose size is
bounded by the number of distinct scores, and cumulative counts over scores
are taken range by range rather than in one global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import unsigned_hash_fraction
from tidewater.operators import logistic
from tidewater.operators.running import running_totals
from tidewater.session import cut_lineage, written_once


# --- splits -------------------------------------------------------------------


def hash_split(
    df: DataFrame, key: str | Column, train_fraction: float = 0.8, seed: int = 42, out: str = "split"
) -> DataFrame:
    """Label rows 'train' or 'test' by a hash of ``seed:key``: repeatable and
    independent of partitioning or row order."""
    k = F.col(key) if isinstance(key, str) else key
    return df.withColumn(
        out, F.when(unsigned_hash_fraction(k, seed) < train_fraction, "train").otherwise("test")
    )


def row_hash_fraction(cols: Sequence[str], seed: int) -> Column:
    """A number in [0, 1) from the values of ``cols``; equal rows get equal values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def row_hash_fold(cols: Sequence[str], seed: int, folds: int) -> Column:
    """A fold number in [0, folds) from the values of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(folds)).cast("int")


# --- features -------------------------------------------------------------------


def category_indexers(cols: Sequence[str], suffix: str = "_idx") -> list[StringIndexer]:
    """Indexers numbering categories from 0 by descending frequency, ties in
    value order; null and unseen values get the next number."""
    return [
        StringIndexer(
            inputCol=c, outputCol=f"{c}{suffix}", handleInvalid="keep", stringOrderType="frequencyDesc"
        )
        for c in cols
    ]


def feature_pipeline(
    categorical: Sequence[str], numeric: Sequence[str], one_hot: bool = False, features: str = "features", invalid: str = "error"
) -> list:
    """Stages that index (and optionally one-hot encode) categories and assemble
    them with numeric columns into one vector. A row with a null or NaN number is an error;
    with ``invalid="skip"`` it is left out, with ``"keep"`` its vector has NaN there."""
    stages: list = list(category_indexers(categorical))
    cat_cols = [f"{c}_idx" for c in categorical]
    if one_hot:
        stages.append(
            OneHotEncoder(
                inputCols=cat_cols, outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"
            )
        )
        cat_cols = [f"{c}_vec" for c in categorical]
    stages.append(VectorAssembler(inputCols=[*numeric, *cat_cols], outputCol=features, handleInvalid=invalid))
    return stages


def feature_arrays(df: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
    """Replace a vector column with a plain array of doubles."""
    return df.withColumn(out, vector_to_array(F.col(features)))


# --- models ---------------------------------------------------------------------


def fit_decision_tree(
    train: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    max_depth: int = 5,
    min_instances: int = 1,
    seed: int = 42,
) -> PipelineModel:
    """Gini decision tree on indexed categories plus numeric columns."""
    tree = DecisionTreeClassifier(
        featuresCol="features", labelCol="_label", impurity="gini", maxDepth=max_depth,
        minInstancesPerNode=min_instances, seed=seed,
    )
    pipe = Pipeline(stages=[*feature_pipeline(categorical, numeric), tree])
    return pipe.fit(train.withColumn("_label", F.col(label).cast("double")))


def fit_logistic(
    train: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
) -> PipelineModel:
    """Binary logistic regression on one-hot categories plus numeric columns."""
    lr = LogisticRegression(featuresCol="features", labelCol="_label", regParam=reg_param, elasticNetParam=elastic_net)
    pipe = Pipeline(stages=[*feature_pipeline(categorical, numeric, one_hot=True), lr])
    return pipe.fit(train.withColumn("_label", F.col(label).cast("double")))


def tune_logistic(
    train: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    reg_params: Sequence[float],
    elastic_nets: Sequence[float],
    fold_col: str,
    folds: int = 3,
    parallelism: int = 4,
):
    """Pick regularisation by cross-validated ROC AUC and refit on all training
    rows; returns the fitted pipeline and the chosen parameters. Categories are encoded once,
    from all training rows: the encoding uses no labels. All folds and parameters share their
    passes over the encoded rows; only with very many categories is each fitted on its own."""
    labelled = train.withColumn("_label", F.col(label).cast("double"))
    encoder = Pipeline(stages=feature_pipeline(categorical, numeric, one_hot=True)).fit(labelled)
    encoded = encoder.transform(labelled)
    lr = LogisticRegression(featuresCol="features", labelCol="_label")
    # the last number of each column is for null
    sizes = {f"c{i}": len(stage.labels) + 1 for i, stage in enumerate(encoder.stages[: len(categorical)])}
    if len(numeric) + sum(sizes.values()) > logistic.MOST_FEATURES:
        best = cross_validator(lr, reg_params, elastic_nets, fold_col, folds, parallelism).fit(
            cut_lineage(encoded.select("features", "_label", fold_col))
        ).bestModel
        return PipelineModel([*encoder.stages, best]), float(best.getRegParam()), float(best.getElasticNetParam())
    rows = written_once(
        encoded.select(
            *[F.col(f"{c}_idx").cast("int").alias(i) for c, i in zip(categorical, sizes)],
            *[_known(c).alias(f"x{i}") for i, c in enumerate(numeric)],
            _known("_label").alias("label"), F.col(fold_col).cast("int").alias("fold"),
        ),
        "logistic-rows",
    )
    penalties = [(r, e) for r in reg_params for e in elastic_nets]
    auc = logistic.cross_validated_auc(rows, [f"x{i}" for i in range(len(numeric))], sizes, penalties, folds)
    reg, enet = penalties[int(auc.mean(axis=0).argmax())]
    best = lr.copy({lr.regParam: float(reg), lr.elasticNetParam: float(enet)}).fit(encoded)
    return PipelineModel([*encoder.stages, best]), float(reg), float(enet)


def _known(name: str) -> Column:
    """The column as double; null and NaN are errors."""
    value = F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
    return F.coalesce(value, F.raise_error(F.lit(f"{name} is null or NaN")).cast("double"))


def cross_validator(
    lr: LogisticRegression, reg_params: Sequence[float], elastic_nets: Sequence[float], fold_col: str, folds: int, parallelism: int
) -> CrossValidator:
    """Cross-validation by ROC AUC with a fit per fold and parameters."""
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).addGrid(lr.elasticNetParam, list(elastic_nets)).build()
    return CrossValidator(
        estimator=lr,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol="_label", rawPredictionCol="rawPrediction", metricName="areaUnderROC"),
        numFolds=folds,
        foldCol=fold_col,
        parallelism=parallelism,
        seed=42,
    )


def score_rows(model, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (int) and ``probability`` of class 1 (double)."""
    scored = model.transform(df)
    return scored.withColumn("prediction", F.col("prediction").cast("int")).withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature name, importance) of a fitted tree pipeline, importance > 0."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    tree = model.stages[-1]
    names = assembler.getInputCols()
    imp = tree.featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(names, imp) if v > 0]


# --- evaluation -----------------------------------------------------------------


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (label, prediction) pair present."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def binary_rates(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """TN, FP, FN, TP and precision, recall, specificity (null with no denominator)."""
    y, p = F.col(label), F.col(prediction)
    c = df.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )
    return c.select(
        "tn", "fp", "fn", "tp",
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"),
        F.try_divide(F.col("tn").cast("double"), F.col("tn") + F.col("fp")).alias("specificity"),
    )


def multiclass_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy and label-weighted precision, recall and F1, from the confusion
    counts (a handful of rows) rather than repeated passes over the data."""
    cm = confusion_counts(df, label, prediction)
    per_label = cm.groupBy(F.col("label").alias("c")).agg(
        F.sum("n").alias("n_c"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("tp_c")
    )
    per_pred = cm.groupBy(F.col("prediction").cast(cm.schema["label"].dataType).alias("c")).agg(
        F.sum("n").alias("pred_c")
    )
    joined = per_label.join(per_pred, "c", "left")
    total = F.sum("n_c").over(Window.partitionBy())
    tp = F.coalesce(F.col("tp_c"), F.lit(0)).cast("double")
    prec = F.when(F.coalesce(F.col("pred_c"), F.lit(0)) > 0, tp / F.col("pred_c")).otherwise(0.0)
    rec = tp / F.col("n_c")
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    rows = joined.select(
        (F.col("n_c") / total).alias("w"), prec.alias("p"), rec.alias("r"), f1.alias("f"), tp.alias("tp"), F.col("n_c")
    )
    return rows.agg(
        (F.sum("tp") / F.sum("n_c")).alias("accuracy"),
        F.sum(F.col("w") * F.col("p")).alias("weighted_precision"),
        F.sum(F.col("w") * F.col("r")).alias("weighted_recall"),
        F.sum(F.col("w") * F.col("f")).alias("weighted_f1"),
    )


def score_cumulative(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score (descending): positives and negatives at it, and the
    cumulative positives and negatives at or above it. Rows are first counted per
    distinct score."""
    per_score = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(score).cast("double").alias("s")
    ).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    return running_totals(per_score, [F.col("s").desc()], {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")})


def binary_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact ROC AUC (ties count one half) and PR AUC (trapezoids over the
    points 'score >= t' for each distinct t, starting at recall 0 with the first
    point's precision); null when a class is absent."""
    cum = score_cumulative(df, label, score)
    totals = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    j = cum.crossJoin(F.broadcast(totals))
    neg_below = F.col("N") - F.col("cum_neg")
    roc_term = F.col("pos") * (neg_below + F.lit(0.5) * F.col("neg"))
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    prev_tp = F.col("cum_pos") - F.col("pos")
    prev_all = prev_tp + F.col("cum_neg") - F.col("neg")
    prev_prec = F.when(prev_all > 0, prev_tp / prev_all).otherwise(prec)
    pr_term = F.try_divide("pos", "P") * (prec + prev_prec) / 2
    agg = j.agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(roc_term).alias("roc"), F.sum(pr_term).alias("pr"),
    )
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        F.try_divide(F.col("roc"), F.col("P") * F.col("N")).alias("roc_auc"),
        F.when(ok, F.col("pr")).alias("pr_auc"),
    )


def split_frames(
    df: DataFrame, key: str | Column, train_fraction: float = 0.8, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(train, test) frames of :func:`hash_split`, without the label column."""
    labelled = hash_split(df, key, train_fraction, seed, "_split")
    return (
        labelled.where(F.col("_split") == "train").drop("_split"),
        labelled.where(F.col("_split") == "test").drop("_split"),
    )
