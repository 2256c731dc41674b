"""Classification metrics computed as Spark aggregations.

Every metric comes from the four confusion counts, gathered in one pass:
tp, fp, fn and tn for the buyer class (label 1).  Per class,
precision = TP/(TP+FP), recall = TP/(TP+FN), F1 = 2PR/(P+R), each 0 when its
divisor is 0.  *Weighted* metrics average both classes weighted by the class's
share of true labels, so weighted recall equals accuracy.  The buyer-class F1
and the weighted F1 are different numbers and are reported separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def f1(p: Column, r: Column) -> Column:
    return safe_div(F.lit(2.0) * p * r, p + r)


def _cnt(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def confusion_count_columns(label: str = "label", prediction: str = "prediction") -> list[Column]:
    y, p = F.col(label) > 0, F.col(prediction) > 0
    return [
        _cnt(y & p).alias("tp"),
        _cnt(~y & p).alias("fp"),
        _cnt(y & ~p).alias("fn"),
        _cnt(~y & ~p).alias("tn"),
    ]


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per (label, prediction) that occurs, with its number of rows."""
    return df.groupBy(F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def binary_from_counts(tp="tp", fp="fp", fn="fn") -> list[Column]:
    tp, fp, fn = F.col(tp), F.col(fp), F.col(fn)
    p = safe_div(tp, tp + fp)
    r = safe_div(tp, tp + fn)
    return [p.alias("precision"), r.alias("recall"), f1(p, r).alias("f1")]


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """tp, fp, fn and buyer-class precision, recall and F1 (per group of ``by``)."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    counts = grouped.agg(*confusion_count_columns(label, prediction))
    return counts.select(*(by or []), "tp", "fp", "fn", *binary_from_counts())


def weighted_from_counts() -> list[Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    p0, r0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp)
    w1, w0 = safe_div(tp + fn, n), safe_div(tn + fp, n)
    return [
        (w0 * p0 + w1 * p1).alias("weighted_precision"),
        (w0 * r0 + w1 * r1).alias("weighted_recall"),
        (w0 * f1(p0, r0) + w1 * f1(p1, r1)).alias("weighted_f1"),
        safe_div(tp + tn, n).alias("accuracy"),
    ]


def weighted_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support-weighted precision, recall and F1 over both classes, plus accuracy."""
    counts = df.agg(*confusion_count_columns(label, prediction))
    return counts.select(*weighted_from_counts())


def mean_of_folds(per_fold: DataFrame, metrics=("precision", "recall", "f1")) -> DataFrame:
    """Unweighted mean of per-fold scores (not a pooled score)."""
    return per_fold.agg(*[F.avg(m).alias(f"mean_{m}") for m in metrics])
