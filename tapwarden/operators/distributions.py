"""Flow distributions by class, file and split. All window functions run on aggregated counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapwarden.functions.ratios import percent
from tapwarden.operators.labels import ClassDictionary
from tapwarden.operators.numbering import number_groups
from tapwarden.schema import SPLITS
from tapwarden.session import materialize_with_metrics

SPLIT_COUNT_COLUMNS = [f"{split}_flows" for split in SPLITS]


def count_flows(flows: DataFrame, *keys: str) -> DataFrame:
    """Count ``flows`` grouped by the given keys."""
    return flows.groupBy(*keys).agg(F.count("*").alias("flows"))


def class_distribution(flows: DataFrame) -> DataFrame:
    """Return each label's flow count, ``percentage`` of all flows and ``class_rank`` by count."""
    ranked = number_groups(
        count_flows(flows, "label"), [F.desc("flows"), "label"], "class_rank"
    )
    total = ranked.agg(F.sum("flows")).scalar()
    percentage = percent(F.col("flows"), total).alias("percentage")
    return ranked.select("label", "flows", percentage, F.col("class_rank").cast("int"))


def class_distribution_by_file(flows: DataFrame) -> DataFrame:
    """Count flows per file and label, with file and class percentages and a per-file rank."""
    count = F.col("flows")
    file_window = Window.partitionBy("source_file")
    class_window = Window.partitionBy("label")
    return count_flows(flows, "source_file", "label").withColumns(
        {
            "pct_of_file": percent(count, F.sum(count).over(file_window)),
            "pct_of_class": percent(count, F.sum(count).over(class_window)),
            "class_rank": F.row_number().over(
                file_window.orderBy(count.desc(), "label")
            ),
        }
    )


def class_shares_before_and_after(flows: DataFrame, condition: Column) -> DataFrame:
    """Return each label's flow count and percentage before and after filtering on ``condition``."""
    counts = flows.groupBy("label").agg(
        F.count("*").alias("flows_before"), F.count_if(condition).alias("flows_after")
    )
    materialized_counts, totals = materialize_with_metrics(
        counts, before=F.sum("flows_before"), after=F.sum("flows_after")
    )
    return materialized_counts.withColumns(
        {
            "pct_before": percent(F.col("flows_before"), F.lit(totals["before"])),
            "pct_after": percent(F.col("flows_after"), F.lit(totals["after"])),
        }
    )


def count_label_variants(raw_flows: DataFrame) -> DataFrame:
    """Return each distinct raw label with a zero-based index and its flow and file counts."""
    variant_counts = (
        count_flows(raw_flows.where(F.col("label").isNotNull()), "label", "source_file")
        .groupBy("label")
        .agg(F.sum("flows").alias("flows"), F.count("*").alias("file_count"))
    )
    indexed = number_groups(variant_counts, ["label"], "label_no", start=0)
    return indexed.select("label", F.col("label_no").cast("int"), "flows", "file_count")


def split_sizes(flows: DataFrame) -> DataFrame:
    """Return the flow count and ``percentage`` of each split, including empty splits."""
    count_exprs = [F.count_if(F.col("split") == split).alias(split) for split in SPLITS]
    counts = flows.agg(F.count("*").alias("total_flows"), *count_exprs)
    percentage = percent(F.col("flows"), F.col("total_flows")).alias("percentage")
    return counts.unpivot("total_flows", list(SPLITS), "split", "flows").select(
        "split", "flows", percentage, "total_flows"
    )


def class_distribution_by_split(
    flows: DataFrame, classes: ClassDictionary
) -> DataFrame:
    """Count flows per split and class, with each class's ``percentage`` of the split."""
    split_total = F.sum("flows").over(Window.partitionBy("split"))
    return count_flows(flows, "split", "label_idx").select(
        "split",
        "label_idx",
        classes.name_of(F.col("label_idx")).alias("label_name"),
        "flows",
        percent(F.col("flows"), split_total).alias("percentage"),
    )


def count_flows_by_split(flows: DataFrame) -> DataFrame:
    """Count flows per label, with one column per split plus ``total_flows``."""
    count_exprs = [
        F.count_if(F.col("split") == split).alias(f"{split}_flows") for split in SPLITS
    ]
    return flows.groupBy("label").agg(*count_exprs, F.count("*").alias("total_flows"))


def split_distribution(flows: DataFrame) -> DataFrame:
    """Return ``count_flows_by_split`` with a ``class_rank`` by descending total count."""
    ranked = number_groups(
        count_flows_by_split(flows), [F.desc("total_flows"), "label"], "class_rank"
    )
    return ranked.withColumn("class_rank", F.col("class_rank").cast("int"))


def get_top_classes(flows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return ``count_flows_by_split`` for the ``top_n`` largest classes, with ``class_rank``."""
    sort_keys = [F.desc("total_flows"), "label"]
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("class_rank")
    top_classes = count_flows_by_split(flows).orderBy(*sort_keys).limit(top_n)
    return top_classes.select("label", rank, *SPLIT_COUNT_COLUMNS, "total_flows")


def get_classes_in_all_splits(flows: DataFrame) -> DataFrame:
    """Return per-split flow counts for labels present in all three splits."""
    return (
        count_flows_by_split(flows)
        .where(F.least(*SPLIT_COUNT_COLUMNS) > 0)
        .drop("total_flows")
    )


def missing_classes(flows: DataFrame) -> DataFrame:
    """Return the (split, label) pairs where the label occurs only in other splits."""
    counts = count_flows_by_split(flows).withColumnsRenamed(
        dict(zip(SPLIT_COUNT_COLUMNS, SPLITS))
    )
    return (
        counts.unpivot(["label", "total_flows"], list(SPLITS), "split", "flows")
        .where(F.col("flows") == 0)
        .select("split", "label", F.col("total_flows").alias("flows_elsewhere"))
    )
