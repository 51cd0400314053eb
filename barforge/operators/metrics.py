"""Classification metrics from grouped confusion counts, and ROC AUC.

Class 1 (up, "tang") is positive, class 0 is down ("giam").  All metrics of
all series, models and folds come from one grouped count of
``(label, prediction)`` pairs.  Undefined precision, recall and F1 are 0;
balanced accuracy averages recall over classes present in the labels;
macro F1 averages F1 over classes present in labels or predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.spec import METRIC_COLUMNS


def confusion_counts(pred: DataFrame, group: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp per group."""
    y, p = F.col(label), F.col(prediction)
    return pred.groupBy(*group).agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def _ratio0(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def _mean_present(pairs: list[tuple[Column, Column]]) -> Column:
    """Mean of the values whose presence flag holds; NULL when none does."""
    total = sum((F.when(flag, v).otherwise(F.lit(0.0)) for v, flag in pairs), F.lit(0.0))
    count = sum((F.when(flag, F.lit(1)).otherwise(F.lit(0)) for _, flag in pairs), F.lit(0))
    return F.when(count > 0, total / count)


def metric_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """accuracy, balanced_accuracy, macro_f1 and the six per-class metrics, by name."""
    n = tn + fp + fn + tp
    actual0, actual1 = tn + fp, fn + tp
    pred0, pred1 = tn + fn, fp + tp
    prec0, rec0 = _ratio0(tn, pred0), _ratio0(tn, actual0)
    prec1, rec1 = _ratio0(tp, pred1), _ratio0(tp, actual1)
    f10 = _ratio0(2 * tn, pred0 + actual0)
    f11 = _ratio0(2 * tp, pred1 + actual1)
    balanced = _mean_present([(rec0, actual0 > 0), (rec1, actual1 > 0)])
    macro = _mean_present([(f10, (actual0 + pred0) > 0), (f11, (actual1 + pred1) > 0)])
    return {
        "accuracy": F.when(n > 0, (tn + tp) / n),
        "balanced_accuracy": balanced,
        "macro_f1": macro,
        "precision_giam": prec0, "recall_giam": rec0, "f1_giam": f10,
        "precision_tang": prec1, "recall_tang": rec1, "f1_tang": f11,
    }


def metrics_from_counts(counts: DataFrame, group: Sequence[str], auc: Column | None = None) -> DataFrame:
    """The ten metrics per group; ``auc`` defaults to the hard-prediction AUC."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    by_name = metric_columns(tn, fp, fn, tp)
    if auc is None:
        # With hard predictions as scores the AUC equals balanced accuracy
        # when both classes occur in the labels.
        auc = F.when((tn + fp > 0) & (fn + tp > 0), by_name["balanced_accuracy"])
    by_name["roc_auc"] = auc
    return counts.select(*group, *[by_name[name].alias(name) for name in METRIC_COLUMNS])


def roc_auc(scored: DataFrame, group: Sequence[str], label: str = "label", score: str = "score",
            partitions: int | None = None) -> DataFrame:
    """ROC AUC per group with ties counting one half; NULL if a class is absent.

    Each distinct ``(group, score)`` adds ``pos * (negatives below + neg / 2)``.
    Scores are first reduced to distinct values with class counts (partial
    aggregation), then range-partitioned by ``(group, score)``, which splits
    a large group over many tasks in score order.  The partition id is then
    an order-preserving bucket: negatives below a score are the negatives of
    earlier buckets of its group (a running sum over a summary of one row
    per bucket) plus those below it inside its bucket.
    """
    from barforge.operators.sequence import materialize

    group = list(group)
    spark = scored.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_score = scored.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(label) == 0).cast("double").alias("_neg"),
    )
    ranged = materialize(by_score.repartitionByRange(n, *group, score).withColumn("_b", F.spark_partition_id()))
    buckets = ranged.groupBy(*group, "_b").agg(F.sum("_neg").alias("_bn"))
    offsets = buckets.select(*group, "_b", F.coalesce(
        F.sum("_bn").over(Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0)).alias("_off"))
    w = Window.partitionBy(*group, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_in", F.coalesce(F.sum("_neg").over(w), F.lit(0.0)))
    ranked = within.join(offsets, on=group + ["_b"], how="inner")
    agg = ranked.groupBy(*group).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_off") + F.col("_in") + F.col("_neg") / 2)).alias("_u"),
    )
    return agg.select(
        *group, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
    )


def classification_report(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy, macro and weighted rows.

    Classes absent from both labels and predictions are left out, and the
    averages use the remaining class rows.
    """
    group = list(group)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    a0, a1, p0, p1 = tn + fp, fn + tp, tn + fn, fp + tp
    classes = F.array(
        F.struct(F.lit("giam").alias("row_label"), _ratio0(tn, p0).alias("precision"),
                 _ratio0(tn, a0).alias("recall"), _ratio0(2 * tn, p0 + a0).alias("f1_score"),
                 a0.alias("support"), ((a0 + p0) > 0).alias("present")),
        F.struct(F.lit("tang").alias("row_label"), _ratio0(tp, p1).alias("precision"),
                 _ratio0(tp, a1).alias("recall"), _ratio0(2 * tp, p1 + a1).alias("f1_score"),
                 a1.alias("support"), ((a1 + p1) > 0).alias("present")),
    )
    per_class = counts.select(*group, n.alias("_n"), F.explode(classes).alias("c")).where("c.present").select(
        *group, "_n", "c.row_label", "c.precision", "c.recall", "c.f1_score",
        F.col("c.support").cast("bigint").alias("support"),
    )
    avgs = per_class.groupBy(*group).agg(
        F.first("_n").alias("_n"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1_score") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").alias("_sup"),
    )
    acc = counts.select(
        *group, F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), F.when(n > 0, (tn + tp) / n).alias("f1_score"),
        n.cast("bigint").alias("support"),
    )
    macro = avgs.select(*group, F.lit("macro avg").alias("row_label"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1_score"),
                        F.col("_sup").cast("bigint").alias("support"))
    weighted = avgs.select(*group, F.lit("weighted avg").alias("row_label"), F.col("wp").alias("precision"),
                           F.col("wr").alias("recall"), F.col("wf").alias("f1_score"),
                           F.col("_sup").cast("bigint").alias("support"))
    return (per_class.drop("_n").unionByName(acc).unionByName(macro).unionByName(weighted))
