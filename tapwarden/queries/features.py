"""Queries that encode labels and turn flows into model inputs."""

from pyspark.sql import DataFrame, SparkSession

from tapwarden.functions.arrays import one_hot
from tapwarden.models.forest import read_ranking, write_ranking
from tapwarden.models.scaling import Scaling
from tapwarden.operators import features
from tapwarden.operators.cleaning import drop_header_rows
from tapwarden.operators.labels import encode_labels, index_labels
from tapwarden.plans import artifacts
from tapwarden.queries import inputs
from tapwarden.schema import feature_columns, measure_columns
from tapwarden.session import resolve_output_folder
from tapwarden.sources.stages import read_splits, write_splits
from tapwarden.sources.tables import read_table


def index_labels_by_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index labels by descending frequency and save the mapping. Null labels get the last index."""
    flows = drop_header_rows(read_table(spark, data_dir, "raw_flows"))
    mapping = index_labels(flows)
    artifacts.write_label_mapping(
        mapping, resolve_output_folder(spark, "label-mapping", output)
    )
    return encode_labels(flows, mapping).select("flow_id", "label", "label_idx")


def index_labels_alphabetically(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index labels alphabetically, save the list, and encode the flows with the saved list."""
    flows = inputs.labelled(spark, data_dir)
    path = resolve_output_folder(spark, "label-list", output)
    artifacts.write_label_lines(index_labels(flows, alphabetical=True), path)
    encoded = encode_labels(flows, artifacts.read_label_lines(spark, path))
    return encoded.select("flow_id", "label", "label_idx")


def select_ranked_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the feature ranking to CSV and return its top 30 features with selection status."""
    path = resolve_output_folder(spark, "feature-ranking", output)
    write_ranking(read_table(spark, data_dir, "feature_ranking"), path)
    available_columns = measure_columns(read_table(spark, data_dir, "flow_splits"))
    return features.get_top_features(read_ranking(spark, path), available_columns)


def load_model_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one folder per split, then read back only the selected features and label index."""
    flows = read_table(spark, data_dir, "flow_splits")
    path = resolve_output_folder(spark, "splits", output)
    ranking = read_table(spark, data_dir, "feature_ranking")
    selection = features.select_features(ranking, measure_columns(flows))
    write_splits(flows, path)
    return features.with_features(
        read_splits(spark, path, flows.schema), selection.used
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble all features into an array column, dropping flows with a missing feature."""
    flows = read_table(spark, data_dir, "flow_splits")
    return features.assemble_features(flows, feature_columns(flows))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the measures in all splits using the train split's sample statistics."""
    flow_splits = read_table(spark, data_dir, "flow_splits")
    measure_names = measure_columns(flow_splits)
    flows = features.with_features(flow_splits, measure_names)
    scaler = Scaling.fit(flows.where("split = 'train'"), measure_names)
    return flows.select(
        "flow_id", "split", "label_idx", scaler.inputs().alias("measures")
    )


def build_network_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build standardised sequences and one-hot labels for neural networks, and save the scaler."""
    data = inputs.load_training_data(spark, data_dir)
    flows = features.with_features(data.splits, data.features.used)
    scaler = Scaling.fit(
        flows.where("split = 'train'"), data.features.used, population=True
    )
    scaler.save(spark, resolve_output_folder(spark, "scaling", output))
    return flows.select(
        "flow_id",
        "split",
        scaler.inputs().cast("array<float>").alias("feature_steps"),
        one_hot("label_idx", len(data.classes)).alias("one_hot"),
    )
