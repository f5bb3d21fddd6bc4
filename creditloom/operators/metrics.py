"""Exact, scalable ranking metrics for a score against a 0/1 label, computed per group.

Rows are first counted per distinct score, which handles ties and skew, and the counts are then
accumulated across ordered slices. Rows with a null score are excluded. By default a high score
predicts label 1; ``low_is_positive`` reverses this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    equal_null,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    percentile_approx,
    row_number,
    spark_partition_id,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from creditloom.functions.aggregates import row_count
from creditloom.functions.names import alias_columns
from creditloom.functions.scalars import array_literal, integer_divide
from creditloom.operators.folds import FOLD
from creditloom.operators.ordering import (
    GROUP_ROW_COUNT,
    POSITION,
    SLICE,
    OrderedSlices,
    repartition_by_slice,
    scan_in_order,
)
from creditloom.session import shuffle_tasks

POOLED_FOLD = 0

_CLASS_COUNT_COLS = ("positives", "negatives")


def class_counts(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, returning the score as ``threshold``.

    A group's null scores produce one row of zero counts, so the group is never dropped.
    """
    has_score = isnotnull(score)
    return df.groupBy(*by, col(score).alias("threshold")).agg(
        count_if(has_score & (col(label) == 1)).alias("positives"),
        count_if(has_score & (col(label) == 0)).alias("negatives"),
    )


def _threshold_sort_order(ascending: bool) -> Column:
    return asc("threshold") if ascending else desc("threshold")


def _ordered_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str], ascending: bool
) -> OrderedSlices:
    return OrderedSlices.in_order(
        class_counts(df.where(isnotnull(score)), label, score, by),
        by,
        [_threshold_sort_order(ascending)],
    )


def _has_both_classes() -> Column:
    return (col("positives_total") > 0) & (col("negatives_total") > 0)


def _merge_partial_aucs(
    partials: DataFrame, by: Sequence[str], sort_order: Column
) -> DataFrame:
    """Merge consecutive score ranges. A range's positives outrank all negatives in preceding ranges."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_pairs = col("positives") * coalesce(
        F.sum("negatives").over(preceding_window), lit(0.0)
    )
    grouped = partials.withColumn("wins", col("wins") + concordant_pairs).groupBy(*by)
    return grouped.agg(
        *alias_columns({name: F.sum(name) for name in (*_CLASS_COUNT_COLS, "wins")})
    )


def _auc_from_slices(
    counts: DataFrame, by: Sequence[str], sort_order: Column
) -> DataFrame:
    """Compute AUC from sliced counts. ``sort_order`` must run from least to most likely positive.

    Each slice is reduced to one row per group before merging, so nothing needs to be materialized.
    """
    partials = counts.withColumn("wins", col("positives") * (col("negatives") / 2))
    merged = _merge_partial_aucs(
        _merge_partial_aucs(partials, [SLICE, *by], sort_order), by, asc(SLICE)
    )
    auc = try_divide("wins", col("positives").cast("double") * col("negatives"))
    return merged.select(
        *by,
        *alias_columns({name: coalesce(name, lit(0)) for name in _CLASS_COUNT_COLS}),
        auc.alias("auc"),
    )


def auc_from_log_odds(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``roc_auc`` result from partial ``class_counts`` whose thresholds are log-odds.

    The scale is known, so slices have fixed boundaries and one shuffle both merges and orders the counts.
    """
    sliced = counts.withColumn(
        SLICE, floor(col("threshold") * shuffle_tasks(counts.sparkSession))
    )
    grouped = sliced.repartition(SLICE, *by).groupBy(SLICE, *by, "threshold")
    return _auc_from_slices(
        grouped.agg(*alias_columns({name: F.sum(name) for name in _CLASS_COUNT_COLS})),
        by,
        asc("threshold"),
    )


def roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    low_is_positive: bool = False,
) -> DataFrame:
    """Return ``positives``, ``negatives`` and ``auc`` per group. ``auc`` is null if either class is missing.

    The AUC is the probability that a random positive outranks a random negative, with ties counting as half.
    """
    sort_order = _threshold_sort_order(ascending=not low_is_positive)
    range_partitioned = class_counts(df, label, score, by).repartitionByRange(
        *by, sort_order
    )
    sliced = repartition_by_slice(
        range_partitioned.withColumn(SLICE, spark_partition_id()),
        shuffle_tasks(df.sparkSession),
    )
    return _auc_from_slices(sliced, by, sort_order)


def with_pooled_fold(df: DataFrame) -> DataFrame:
    """Emit each row twice: once in its own ``fold`` and once in fold 0, which pools all folds."""
    return df.withColumn(FOLD, explode(array(lit(POOLED_FOLD), FOLD)))


def auc_by_fold(
    df: DataFrame,
    label: str,
    score: str,
    folds: DataFrame,
    by: Sequence[str] = (),
    low_is_positive: bool = False,
) -> DataFrame:
    """Add ``row_count``, ``positives`` and ``auc`` to ``folds``, a table of groups and folds that includes fold 0.

    Fold 0 also gets ``auc_std``, the population standard deviation of its group's per-fold AUCs.
    """
    aucs = roc_auc(with_pooled_fold(df), label, score, [*by, FOLD], low_is_positive)
    is_pooled = col(FOLD) == POOLED_FOLD
    auc_std = when(
        is_pooled,
        stddev_pop(when(~is_pooled, col("auc"))).over(Window.partitionBy(*by)),
    )
    fold_metrics = folds.join(aucs, [*by, FOLD], "left").fillna(
        0, list(_CLASS_COUNT_COLS)
    )
    return fold_metrics.withColumns(
        {"row_count": col("positives") + col("negatives"), "auc_std": auc_std}
    )


def _with_origin(curve: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    point = struct("point", "threshold", "fpr", "tpr")
    origin = struct(
        *alias_columns(
            {"point": lit(0), "threshold": lit(None), "fpr": lit(0.0), "tpr": lit(0.0)}
        )
    )
    return curve.select(
        *keep_cols,
        inline(when(col("point") == 1, array(origin, point)).otherwise(array(point))),
    )


def roc_curve(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    low_is_positive: bool = False,
    drop_intermediate: bool = True,
) -> DataFrame:
    """Return the ROC curve (``point``, ``threshold``, ``fpr``, ``tpr``) of each group that has both classes.

    Point 0 is the origin. ``drop_intermediate`` drops interior points whose step equals the next
    step, since they are collinear with their neighbors.
    """
    # Scan the curve in reverse so that each point's next step is available as a lag.
    slices = _ordered_counts(df, label, score, by, ascending=not low_is_positive)
    steps = slices.scan(sums=_CLASS_COUNT_COLS, previous=_CLASS_COUNT_COLS).where(
        _has_both_classes()
    )
    if drop_intermediate:
        is_same_step = equal_null("positives", "positives_previous") & equal_null(
            "negatives", "negatives_previous"
        )
        steps = slices.again(
            steps.where(~is_same_step | (col(POSITION) == col(GROUP_ROW_COUNT)))
        ).scan()

    def predicted_positive_rate(name: str) -> Column:
        return (col(f"{name}_total") - col(f"{name}_so_far") + col(name)) / col(
            f"{name}_total"
        )

    point = col(GROUP_ROW_COUNT) - col(POSITION) + 1
    curve = steps.withColumns(
        {
            "point": point,
            "fpr": predicted_positive_rate("negatives"),
            "tpr": predicted_positive_rate("positives"),
        }
    )
    return _with_origin(curve, by)


def best_threshold(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    low_is_positive: bool = False,
) -> DataFrame:
    """Return the strictest threshold that maximizes Youden's J (``tpr - fpr``), with its confusion matrix."""
    tp = col("positives_so_far")
    fp = col("negatives_so_far")
    positives = col("positives_total")
    negatives = col("negatives_total")
    # Cross-multiply to compare exact integers, so floating-point error cannot break ties.
    scaled_youden_j = (
        tp.cast("decimal(19,0)") * negatives - fp.cast("decimal(19,0)") * positives
    )
    confusion_cols = {
        "threshold": "threshold",
        "tp": tp,
        "fp": fp,
        "fn": positives - tp,
        "tn": negatives - fp,
    }
    rates = {"tpr": tp / positives, "fpr": fp / negatives}
    best = max_by(
        struct(*alias_columns({**confusion_cols, **rates})),
        struct(scaled_youden_j, -col(POSITION)),
    )
    cumulative = (
        _ordered_counts(df, label, score, by, low_is_positive)
        .scan(sums=_CLASS_COUNT_COLS)
        .where(_has_both_classes())
    )
    return (
        cumulative.groupBy(*by)
        .agg(best.alias("best"))
        .where(isnotnull("best"))
        .select(*by, "best.*")
    )


def precision_recall(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    low_is_positive: bool = False,
) -> DataFrame:
    """Return ``precision`` and ``recall`` at every threshold for each group that has positives.

    ``average_precision`` weights each point's precision by its increase in recall.
    """
    tp = col("positives_so_far")
    positives = col("positives_total")
    precision = tp / (tp + col("negatives_so_far"))
    slices = _ordered_counts(df, label, score, by, ascending=low_is_positive)
    cumulative = slices.scan(sums=_CLASS_COUNT_COLS).where(positives > 0)
    weighted = slices.again(
        cumulative.withColumn("gain", precision * col("positives"))
    ).scan(sums=["gain"])
    return weighted.select(
        *by,
        col(POSITION).alias("point"),
        "threshold",
        precision.alias("precision"),
        (tp / positives).alias("recall"),
        (col("gain_total") / positives).alias("average_precision"),
    )


def _assign_score_bands(
    df: DataFrame, label: str, score: str, key: str, by: Sequence[str], num_bands: int
) -> DataFrame:
    ranked = scan_in_order(
        df.where(isnotnull(score)).select(*by, score, key, label), by, [score, key]
    )
    return ranked.withColumn(
        "band",
        (integer_divide((col(POSITION) - 1) * num_bands, GROUP_ROW_COUNT) + 1).cast(
            "int"
        ),
    )


def calibration_table(
    df: DataFrame, label: str, score: str, key: str, num_bands: int = 10
) -> DataFrame:
    """Compare predicted probabilities with observed outcomes in equal-frequency score bands.

    Bands are ordered by ascending score, with ties broken by ``key``. Band 0 pools all bands.
    """
    pooled = _assign_score_bands(df, label, score, key, [], num_bands).withColumn(
        "band", explode(array(lit(POOLED_FOLD), "band"))
    )
    aggs = {
        "row_count": row_count(),
        "positives": count_if(col(label) == 1),
        "min_score": F.min(score),
        # Clip the mean, since rounding could push the mean of identical scores outside [min, max].
        "mean_score": least(greatest(avg(score), F.min(score)), F.max(score)),
        "max_score": F.max(score),
        "positive_rate": avg(label),
        "gap": avg(score) - avg(label),
        "brier": avg((col(score) - col(label)) ** 2),
    }
    return pooled.groupBy("band").agg(*alias_columns(aggs))


def gains_table(
    df: DataFrame,
    label: str,
    score: str,
    key: str,
    by: Sequence[str],
    num_bands: int = 10,
) -> DataFrame:
    """Return each group's counts, positive rate and cumulative gains in equal-frequency score bands.

    Bands are ordered by ascending score, with ties broken by ``key``.
    """
    band_stats = (
        _assign_score_bands(df, label, score, key, by, num_bands)
        .groupBy(*by, "band")
        .agg(
            row_count().alias("row_count"),
            count_if(col(label) == 1).alias("positives"),
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
        )
    )
    group_window = Window.partitionBy(*by)
    captured_share = try_divide(
        F.sum("positives").over(group_window.orderBy("band")),
        F.sum("positives").over(group_window),
    )
    return band_stats.withColumns(
        {
            "positive_rate": col("positives") / col("row_count"),
            "captured_share": captured_share,
        }
    )


def approx_roc_curve(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    low_is_positive: bool = False,
    steps: int = 500,
) -> DataFrame:
    """Approximate the ROC curve and its ``auc`` in one scan, without sorting the input.

    Each class is summarized by ``steps`` evenly spaced quantiles. The result is their exact ROC curve,
    with at most ``2 * steps + 1`` points. The error is at most 1.05 / ``steps`` for the rates and
    twice that for the AUC.
    """
    sign = 1 if low_is_positive else -1
    grid = array_literal([step / steps for step in range(1, steps + 1)], "double")
    sketch = percentile_approx(col(score) * sign, grid, 20 * steps).alias("quantiles")
    quantiles = (
        df.groupBy(*by, label)
        .agg(sketch)
        .select(*by, label, explode("quantiles").alias(score))
    )

    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy("threshold")
    fpr = F.sum("negatives").over(ordered_window) / steps
    tpr = F.sum("positives").over(ordered_window) / steps
    points = class_counts(quantiles, label, score, by).withColumns(
        {"point": row_number().over(ordered_window), "fpr": fpr, "tpr": tpr}
    )
    trapezoid_area = (
        col("negatives") / steps * (col("tpr") - col("positives") / (2 * steps))
    )
    totals = {
        f"{name}_total": F.sum(name).over(group_window) for name in _CLASS_COUNT_COLS
    }
    curve = points.withColumns(
        {
            "auc": F.sum(trapezoid_area).over(group_window),
            "threshold": col("threshold") * sign,
            **totals,
        }
    )
    curve = _with_origin(curve.where(_has_both_classes()), [*by, "auc"])
    return curve.select(*by, "point", "threshold", "fpr", "tpr", "auc")
