"""Model evaluation over any scored table.

Every metric is an aggregate over the scored rows, so a deterministic score
column gives an exact answer and no metric collects predictions to the driver.
Curve metrics first reduce rows to counts per distinct score (a partial
aggregate) and then add these up range by range, since a model may give nearly
every row a score of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.operators.windows import running_totals


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def confusion_counts(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """TP, FP, TN and FN of a binary prediction in one pass."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    return scored.agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"))


def binary_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Confusion counts, precision, recall and F1; a zero divisor gives NULL."""
    c = confusion_counts(scored, label, prediction)
    prec = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _div(F.col("tp"), F.col("tp") + F.col("fn"))
    c = c.withColumns({"precision": prec, "recall": rec})
    return c.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                            F.col("precision") + F.col("recall")))


def threshold_metrics(scored: DataFrame, label: str, probability: Column, thresholds: Sequence[float]) -> DataFrame:
    """Counts, precision and recall after moving the cut on a probability (no refit)."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    exploded = scored.select(F.col(label).alias("_y"), probability.alias("_p"), F.explode(ts).alias("threshold"))
    y, p = F.col("_y") == 1, F.col("_p") >= F.col("threshold")
    c = exploded.groupBy("threshold").agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"))
    return c.withColumns({"precision": _div(F.col("tp"), F.col("tp") + F.col("fp")),
                          "recall": _div(F.col("tp"), F.col("tp") + F.col("fn"))})


def score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score: positives, negatives, and how many of each score at or above it."""
    by = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    c = running_totals(by, [F.desc("threshold")], {"tp": "pos", "fp": "neg"})
    positives, negatives = c.agg(F.sum("pos"), F.sum("neg")).first()
    return c.withColumns({"positives": F.lit(positives).cast("bigint"), "negatives": F.lit(negatives).cast("bigint")})


def roc_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """False and true positive rates when rows scoring at or above each distinct score are positive."""
    c = score_counts(scored, label, score)
    return c.select("threshold", _div(F.col("fp"), F.col("negatives")).alias("fpr"),
                    _div(F.col("tp"), F.col("positives")).alias("tpr"))


def precision_recall_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Precision and recall per distinct threshold, marking the threshold nearest zero."""
    c = score_counts(scored, label, score)
    nearest = c.agg(F.min(F.struct(F.abs("threshold").alias("distance"), "threshold")).alias("n")).select("n.threshold").first()[0]
    return c.select("threshold", _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    _div(F.col("tp"), F.col("positives")).alias("recall"),
                    F.col("threshold").eqNullSafe(F.lit(nearest)).alias("nearest_zero"))


def roc_auc(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve: P(positive scores above negative), ties counting one half."""
    c = score_counts(scored, label, score)
    below = F.col("negatives") - F.col("fp")
    return c.agg(F.first("positives").alias("positives"), F.first("negatives").alias("negatives"),
                 F.sum(F.col("pos") * below + F.col("pos") * F.col("neg") * 0.5).alias("_u")).select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        _div(F.col("_u"), F.col("positives") * F.col("negatives")).alias("auc"))


def auc_value(scored: DataFrame, label: str, score: str) -> float | None:
    """The AUC as a driver-side number (a one-row summary)."""
    return roc_auc(scored, label, score).first()["auc"]


def confusion_matrix(scored: DataFrame, actual: str, predicted: str, name: str = "count") -> DataFrame:
    """Multiclass actual x predicted counts (non-empty cells only)."""
    return scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias(name))


def classification_report(scored: DataFrame, actual: str, predicted: str, classes: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus micro and macro rows.

    A zero divisor gives 0. Micro pools all counts; macro is the unweighted
    mean over the listed classes. Both carry the total support.
    """
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(F.col(actual) == F.col(predicted)).alias("correct")]
    for c in classes:
        aggs += [F.count_if((F.col(actual) == c) & (F.col(predicted) == c)).alias(f"tp_{c}"),
                 F.count_if(F.col(predicted) == c).alias(f"pp_{c}"),
                 F.count_if(F.col(actual) == c).alias(f"ap_{c}")]
    row = scored.agg(*aggs)

    def z(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    per = []
    for c in classes:
        p, r = z(F.col(f"tp_{c}"), F.col(f"pp_{c}")), z(F.col(f"tp_{c}"), F.col(f"ap_{c}"))
        per.append(F.struct(F.lit(c).alias("band"), p.alias("precision"), r.alias("recall"),
                            z(2 * p * r, p + r).alias("f1"), F.col(f"ap_{c}").cast("bigint").alias("support")))
    acc = z(F.col("correct"), F.col("total"))
    micro = F.struct(F.lit("micro").alias("band"), acc.alias("precision"), acc.alias("recall"),
                     acc.alias("f1"), F.col("total").cast("bigint").alias("support"))
    k = float(len(classes))
    macro = F.struct(F.lit("macro").alias("band"),
                     (sum(s["precision"] for s in per) / k).alias("precision"),
                     (sum(s["recall"] for s in per) / k).alias("recall"),
                     (sum(s["f1"] for s in per) / k).alias("f1"), F.col("total").cast("bigint").alias("support"))
    return row.select(F.explode(F.array(*per, micro, macro)).alias("r")).select("r.*")


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Row count, MSE, RMSE and R-squared in one pass (two aggregates)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.pow(y - p, 2)).alias("mse"),
        F.sum(F.pow(y - p, 2)).alias("_sse"), (F.var_pop(y) * F.count(F.lit(1))).alias("_sst")).select(
        "rows", "mse", F.sqrt("mse").alias("rmse"), (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"))


def r2_value(scored: DataFrame, label: str, prediction: str) -> float | None:
    return regression_metrics(scored, label, prediction).first()["r2"]


def accuracy(scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    g = scored.groupBy(*by) if by else scored.groupBy()
    return g.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col(label) == F.col(prediction)).alias("correct")).withColumn(
        "accuracy", _div(F.col("correct"), F.col("rows")))


def worst_errors(scored: DataFrame, error: Column, k: int) -> DataFrame:
    """Rows whose absolute error is at least the k-th largest absolute error (ties included)."""
    e = scored.withColumn("_abs", F.abs(error))
    cut = e.select("_abs").where(F.col("_abs").isNotNull()).orderBy(F.desc("_abs")).limit(k).agg(F.min("_abs")).first()[0]
    if cut is None:
        return e.where(F.lit(False)).drop("_abs")
    return e.where(F.col("_abs") >= F.lit(cut)).drop("_abs")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights ``n / (classes * n_class)`` per label."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = Window.partitionBy()
    return counts.select(label, "rows", (F.sum("rows").over(tot) / (F.count(F.lit(1)).over(tot) * F.col("rows"))).alias("weight"))
