"""Classification metrics, optionally grouped by keys such as model and split.

``count_confusion_pairs`` aggregates scored flows into counts per true and predicted class. Every
metric except log loss is derived from those counts, so the flows are scanned only once. Division
by zero yields 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapwarden.functions.arrays import literal_array
from tapwarden.functions.ratios import zero_if_null, safe_divide
from tapwarden.operators.distributions import count_flows
from tapwarden.operators.labels import ClassDictionary

# Clip probabilities to [epsilon, 1 - epsilon] to keep the log loss finite.
PROBABILITY_EPSILON = 1e-7

SCORE_COLUMNS = ("precision_score", "recall", "f1")


def count_confusion_pairs(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``flows`` for each observed (``label_idx``, ``prediction``) pair.

    Unlabelled flows are included so that their group appears in results, but affect no metric.
    """
    return count_flows(predictions, *by, "label_idx", "prediction")


def _count_by_class(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``tp``, ``support`` and ``predicted`` for each observed true or predicted class."""
    label_idx = F.col("label_idx")
    prediction = F.col("prediction").cast("bigint")
    labelled_count = F.when(label_idx.isNotNull(), F.col("flows"))
    is_actual = F.col("class") == label_idx
    is_predicted = F.col("class") == prediction
    return (
        pair_counts.withColumn(
            "class", F.explode(F.array_distinct(F.array(label_idx, prediction)))
        )
        .groupBy(*by, "class")
        .agg(
            zero_if_null(F.sum(F.when(is_actual & is_predicted, labelled_count))).alias(
                "tp"
            ),
            zero_if_null(F.sum(F.when(is_actual, labelled_count))).alias("support"),
            zero_if_null(F.sum(F.when(is_predicted, labelled_count))).alias(
                "predicted"
            ),
        )
        .withColumnRenamed("class", "label_idx")
    )


def _class_scores() -> dict[str, Column]:
    return {
        "precision_score": safe_divide("tp", "predicted"),
        "recall": safe_divide("tp", "support"),
        "f1": safe_divide(2 * F.col("tp"), F.col("support") + F.col("predicted")),
    }


def _fill_missing_classes(
    sparse_df: DataFrame, classes: ClassDictionary, by: Sequence[str]
) -> DataFrame:
    """Return one row per group and dictionary class, with nulls for missing classes.

    ``sparse_df`` has at most one row per group and ``label_idx``, so each group's map is bounded
    by the dictionary size.
    """
    label_idx = F.col("label_idx")
    values = F.struct(
        *[name for name in sparse_df.columns if name not in (*by, "label_idx")]
    )
    entries = F.collect_list(
        F.when(classes.contains(label_idx), F.struct(label_idx, values))
    )
    all_classes = F.posexplode(literal_array(classes.names, "string")).alias(
        "label_idx", "label_name"
    )
    return (
        sparse_df.groupBy(*by)
        .agg(F.map_from_entries(entries).alias("found"))
        .select(*by, "found", all_classes)
        .withColumn("label_idx", label_idx.cast("bigint"))
        .withColumn("found", F.try_element_at("found", label_idx))
        .select(*by, "label_idx", "label_name", "found.*")
    )


def _support_weighted(score_col: str) -> Column:
    return safe_divide(F.sum(F.col(score_col) * F.col("support")), F.sum("support"))


def _accuracy() -> Column:
    return safe_divide(F.sum("tp"), F.sum("support"))


def overall_metrics(pair_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1."""
    return (
        _count_by_class(pair_counts, by)
        .withColumns(_class_scores())
        .groupBy(*by)
        .agg(
            zero_if_null(F.sum("support")).alias("flows"),
            _accuracy().alias("accuracy"),
            _support_weighted("precision_score").alias("weighted_precision"),
            _accuracy().alias("weighted_recall"),
            _support_weighted("f1").alias("weighted_f1"),
        )
    )


def class_metrics(
    pair_counts: DataFrame, classes: ClassDictionary, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 for every class, including unobserved ones.

    Predictions must be valid class indices. A flow whose label is not in the dictionary counts as
    a false positive for its predicted class.
    """
    tp = F.col("tp")
    support = F.col("support")
    predicted = F.col("predicted")
    total_flows = F.sum(predicted).over(Window.partitionBy(*by))
    return (
        _fill_missing_classes(_count_by_class(pair_counts, by), classes, by)
        .fillna(0, ["tp", "support", "predicted"])
        .withColumns({"fp": predicted - tp, "fn": support - tp, **_class_scores()})
        .withColumn("tn", total_flows - support - F.col("fp"))
        .select(
            *by,
            "label_idx",
            "label_name",
            "tp",
            "fp",
            "fn",
            "tn",
            "support",
            *SCORE_COLUMNS,
        )
    )


def merge_unknown_labels(df: DataFrame, classes: ClassDictionary) -> DataFrame:
    """Map all unknown labels to a single index so invalid values cannot inflate the class count."""
    label_idx = F.col("label_idx")
    merged_idx = F.when(~classes.contains(label_idx), len(classes)).otherwise(label_idx)
    return df.withColumn("label_idx", merged_idx)


def macro_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute macro averages of ``class_metrics``, weighting all classes equally."""
    return metrics.groupBy(*by).agg(
        F.count("*").cast("int").alias("class_count"),
        F.avg("precision_score").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )


def headline_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``class_metrics`` into accuracy, weighted F1 and macro F1 for model comparison."""
    return metrics.groupBy(*by).agg(
        F.sum("support").alias("flows"),
        _accuracy().alias("accuracy"),
        _support_weighted("f1").alias("weighted_f1"),
        F.avg("f1").alias("macro_f1"),
    )


def count_classes_by_recall_band(
    metrics: DataFrame, by: Sequence[str] = (), high: float = 0.9, low: float = 0.5
) -> DataFrame:
    """Count the classes in ``class_metrics`` with recall above ``high`` and those below ``low``."""
    return metrics.groupBy(*by).agg(
        F.count("*").cast("int").alias("class_count"),
        F.count_if(F.col("recall") > high).cast("int").alias("high_recall_classes"),
        F.count_if(F.col("recall") < low).cast("int").alias("low_recall_classes"),
    )


def classification_report(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``class_metrics`` scores plus accuracy, macro average and weighted average rows."""

    def build_summary_row(offset: int, name: str, scores: Sequence[Column]) -> Column:
        return F.struct(
            (F.count("*") + offset).cast("int").alias("row_no"),
            F.lit(name).alias("row_name"),
            *[score.alias(column) for score, column in zip(scores, SCORE_COLUMNS)],
            F.sum("support").alias("support"),
        )

    summaries = F.array(
        build_summary_row(0, "accuracy", [_accuracy()] * len(SCORE_COLUMNS)),
        build_summary_row(1, "macro avg", [F.avg(score) for score in SCORE_COLUMNS]),
        build_summary_row(
            2, "weighted avg", [_support_weighted(score) for score in SCORE_COLUMNS]
        ),
    )
    class_rows = metrics.select(
        *by,
        F.col("label_idx").cast("int").alias("row_no"),
        F.col("label_name").alias("row_name"),
        *SCORE_COLUMNS,
        "support",
    )
    summary_rows = (
        metrics.groupBy(*by).agg(summaries.alias("rows")).select(*by, F.inline("rows"))
    )
    return class_rows.unionByName(summary_rows)


def pivot_f1_scores(
    pair_counts: DataFrame,
    classes: ClassDictionary,
    pivot_col: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot per-class F1 scores on ``pivot_col``, with a ``<value>_f1`` column per pivot value."""
    scores = _count_by_class(pair_counts, [pivot_col]).withColumns(_class_scores())
    rename_map = {value: f"{value}_f1" for value in pivot_values}
    pivoted = scores.groupBy("label_idx").pivot(pivot_col, list(pivot_values)).max("f1")
    return _fill_missing_classes(
        pivoted.withColumnsRenamed(rename_map), classes, ()
    ).fillna(0.0)


def explain_accuracy_gap(
    live: DataFrame, batch: DataFrame, classes: ClassDictionary
) -> DataFrame:
    """Decompose the accuracy gap between live and batch runs by class, given their pair counts.

    ``mix_points`` is the live accuracy lost to a shift in the class's share of flows, and
    ``recall_points`` is the accuracy lost to lower recall. Summed over all classes, they equal
    batch accuracy minus live accuracy on flows whose label is in the dictionary.
    """
    combined = live.withColumn("side", F.lit("live")).union(
        batch.withColumn("side", F.lit("batch"))
    )
    known_pairs = combined.where(classes.contains(F.col("label_idx")))
    share = safe_divide("support", F.sum("support").over(Window.partitionBy("side")))
    pivoted = (
        _count_by_class(known_pairs, ["side"])
        .withColumns({"share": share, **_class_scores()})
        .groupBy("label_idx")
        .pivot("side", ["live", "batch"])
        .agg(F.max("share").alias("share"), F.max("recall").alias("recall"))
    )
    effects = {
        "mix_points": F.expr("100 * (batch_share - live_share) * batch_recall"),
        "recall_points": F.expr("100 * (batch_recall - live_recall) * live_share"),
    }
    return _fill_missing_classes(pivoted, classes, ()).fillna(0.0).withColumns(effects)


def confusion_matrix(
    pair_counts: DataFrame, classes: ClassDictionary, by: Sequence[str] = ()
) -> DataFrame:
    """Return the flow count and row-normalized share for every pair of dictionary classes."""
    prediction = F.col("prediction").cast("bigint")
    is_known = classes.contains(prediction)
    cells = F.collect_list(F.when(is_known, F.struct(prediction, "flows")))
    matrix_rows = pair_counts.groupBy(*by, "label_idx").agg(
        F.map_from_entries(cells).alias("cells"),
        F.sum(F.when(is_known, F.col("flows"))).alias("support"),
    )
    matrix_columns = F.posexplode(literal_array(classes.names, "string"))
    flow_count = zero_if_null(F.try_element_at("cells", prediction))
    return (
        _fill_missing_classes(matrix_rows, classes, by)
        .select("*", matrix_columns.alias("prediction", "predicted_label"))
        .select(
            *by,
            "label_idx",
            prediction,
            F.col("label_name").alias("true_label"),
            "predicted_label",
            flow_count.alias("flows"),
            safe_divide(flow_count, "support").alias("row_share"),
        )
    )


def find_top_misclassifications(
    pair_counts: DataFrame, classes: ClassDictionary, by: Sequence[str] = ()
) -> DataFrame:
    """Return each true class's recall and most frequent prediction (lowest index on ties)."""
    flow_count = F.col("flows")
    prediction = F.col("prediction")
    class_stats = pair_counts.groupBy(*by, "label_idx").agg(
        F.sum(flow_count).alias("support"),
        F.sum(F.when(prediction == F.col("label_idx"), flow_count)).alias("tp"),
        F.max_by(prediction, F.struct(flow_count, -prediction)).alias("favourite"),
        F.max(flow_count).alias("favourite_flows"),
    )
    top_prediction = F.col("favourite")
    return _fill_missing_classes(class_stats, classes, by).select(
        *by,
        "label_idx",
        "label_name",
        zero_if_null("support").alias("support"),
        safe_divide("tp", "support").alias("recall"),
        F.when(top_prediction.isNotNull(), classes.name_of(top_prediction)).alias(
            "most_predicted_as"
        ),
        zero_if_null("favourite_flows").alias("most_predicted_flows"),
    )


def log_loss(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean cross-entropy and accuracy over flows whose true class has a probability."""
    label_idx = F.col("label_idx")
    true_class_prob = F.get("probabilities", label_idx.cast("int"))
    min_prob = F.lit(PROBABILITY_EPSILON)
    max_prob = F.lit(1 - PROBABILITY_EPSILON)
    return (
        predictions.where((label_idx >= 0) & (label_idx < F.size("probabilities")))
        .groupBy(*by)
        .agg(
            F.count("*").alias("flows"),
            F.avg(
                -F.log(F.least(F.greatest(true_class_prob, min_prob), max_prob))
            ).alias("log_loss"),
            F.avg((F.col("prediction") == label_idx).cast("double")).alias("accuracy"),
        )
    )
