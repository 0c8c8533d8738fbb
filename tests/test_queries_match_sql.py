"""Verify that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tapwarden.queries import (
    captures,
    captures_sql,
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    profiling,
    profiling_sql,
    sampling,
    sampling_sql,
    scoring,
    scoring_sql,
    splits,
    splits_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_matches_sql

SQL_BY_FUNCTION = {
    captures.list_capture_files: captures_sql.CAPTURE_FILE_SIZES_SQL,
    captures.read_capture_files: captures_sql.CAPTURE_CELLS_SQL,
    captures.land_capture_files: captures_sql.LANDED_ROWS_SQL,
    captures.infer_capture_types: captures_sql.CAPTURE_COLUMN_TYPES_SQL,
    captures.capture_header_drift: captures_sql.HEADER_DRIFT_SQL,
    captures.malformed_capture_lines: captures_sql.MALFORMED_LINES_SQL,
    captures.ingest_capture_files: captures_sql.INGESTION_REPORT_SQL,
    captures.merge_capture_files: captures_sql.MERGED_CAPTURES_SQL,
    captures.audit_capture_folder: captures_sql.CAPTURE_AUDIT_SQL,
    captures.apply_saved_preparation: captures_sql.PREPARED_CAPTURES_SQL,
    cleaning.clean_flow_cells: cleaning_sql.CLEAN_CELLS_SQL,
    cleaning.impute_file_medians: cleaning_sql.IMPUTED_BY_FILE_SQL,
    cleaning.impute_global_medians: cleaning_sql.IMPUTED_GLOBALLY_SQL,
    cleaning.drop_zero_columns: cleaning_sql.DROP_ZERO_COLUMNS_SQL,
    cleaning.clip_outliers: cleaning_sql.CLIPPED_SQL,
    cleaning.add_epoch_seconds: cleaning_sql.EPOCH_SECONDS_SQL,
    cleaning.numeric_timestamp: cleaning_sql.VALID_TIMESTAMPS_SQL,
    profiling.preview_flows: profiling_sql.FIRST_ROWS_SQL,
    profiling.header_row_counts: profiling_sql.HEADER_ROW_COUNTS_SQL,
    profiling.missing_cell_counts: profiling_sql.MISSING_CELL_COUNTS_SQL,
    profiling.column_ranges: profiling_sql.COLUMN_RANGES_SQL,
    profiling.column_quantiles: profiling_sql.COLUMN_QUANTILES_SQL,
    profiling.stage_profile: profiling_sql.STAGE_PROFILE_SQL,
    profiling.class_distribution: profiling_sql.CLASS_DISTRIBUTION_SQL,
    profiling.class_distribution_by_file: profiling_sql.CLASSES_BY_FILE_SQL,
    profiling.distinct_raw_labels: profiling_sql.LABEL_SPELLINGS_SQL,
    splits.split_sizes: splits_sql.SPLIT_SIZES_SQL,
    splits.split_class_shares: splits_sql.SPLIT_CLASS_SHARES_SQL,
    splits.split_distribution: splits_sql.SPLIT_DISTRIBUTION_SQL,
    splits.split_distribution_common: splits_sql.COMMON_CLASSES_SQL,
    splits.missing_classes: splits_sql.MISSING_CLASSES_SQL,
    splits.top_classes: splits_sql.TOP_CLASSES_SQL,
    splits.class_weights: splits_sql.CLASS_WEIGHTS_SQL,
    splits.attach_class_weights: splits_sql.WEIGHTED_FLOWS_SQL,
    sampling.split_quotas: sampling_sql.SPLIT_QUOTAS_SQL,
    sampling.class_balance_effect: sampling_sql.SHARES_AFTER_CAPPING_SQL,
    sampling.split_by_time: sampling_sql.CHRONOLOGICAL_SPLITS_SQL,
    features.index_labels_by_frequency: features_sql.FREQUENCY_INDICES_SQL,
    features.index_labels_alphabetically: features_sql.ALPHABETICAL_INDICES_SQL,
    features.select_ranked_features: features_sql.TOP_FEATURES_SQL,
    features.load_model_inputs: features_sql.MODEL_INPUTS_SQL,
    features.assemble_feature_vectors: features_sql.FEATURE_VECTORS_SQL,
    features.standardize_features: features_sql.STANDARDIZED_SQL,
    features.build_network_inputs: features_sql.NETWORK_INPUTS_SQL,
    scoring.score_logistic: scoring_sql.LOGISTIC_SCORES_SQL,
    scoring.backfill_capture_alerts: scoring_sql.CAPTURE_ALERTS_SQL,
    evaluation.enrich_predictions: evaluation_sql.DETECTIONS_SQL,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_COUNTS_SQL,
    evaluation.overall_metrics: evaluation_sql.OVERALL_METRICS_SQL,
    evaluation.macro_metrics: evaluation_sql.MACRO_METRICS_SQL,
    evaluation.log_loss: evaluation_sql.LOG_LOSS_SQL,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX_SQL,
    evaluation.class_diagnosis: evaluation_sql.CLASS_DIAGNOSIS_SQL,
    evaluation.per_class_metrics: evaluation_sql.PER_CLASS_METRICS_SQL,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT_SQL,
    evaluation.recall_bands: evaluation_sql.RECALL_BANDS_SQL,
    evaluation.compare_model_f1: evaluation_sql.F1_BY_MODEL_SQL,
    evaluation.choose_alert_thresholds: evaluation_sql.ALERT_THRESHOLDS_SQL,
    streams.decode_message_stream: streams_sql.DECODED_MESSAGES_SQL,
    streams.stream_rejected_messages: streams_sql.REJECTED_MESSAGES_SQL,
    streams.stream_traffic_summary: streams_sql.TRAFFIC_WINDOWS_SQL,
    streams.stream_alerts_by_label: streams_sql.ALERT_TOTALS_SQL,
    streams.stream_class_metrics: streams_sql.STREAM_CLASS_METRICS_SQL,
    streams.stream_batch_accuracy_gap: streams_sql.ACCURACY_GAP_SQL,
    streams.stream_alert_incidents: streams_sql.INCIDENTS_SQL,
    streams.stream_feature_drift: streams_sql.FEATURE_DRIFT_SQL,
    stores.alerts_by_label: stores_sql.ALERTS_BY_LABEL_SQL,
    stores.batch_summary: stores_sql.BATCH_SUMMARY_SQL,
    stores.batch_accuracy: stores_sql.BATCH_ACCURACY_SQL,
    stores.batch_attack_distribution: stores_sql.BATCH_ATTACKS_SQL,
    stores.reconcile_alert_store: stores_sql.RECONCILIATION_SQL,
    stores.verify_stored_results: stores_sql.STORE_TOTALS_SQL,
    stores.accuracy_gap_by_class: stores_sql.GAP_BY_CLASS_SQL,
    stores.upsert_replayed_batches: stores_sql.LATEST_WRITES_SQL,
    stores.rebuild_alerts: stores_sql.CURRENT_ATTACKS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since each mostly waits on query planning."""

    def compare_with_sql(query, input_dir: str) -> None:
        assert_matches_sql(query(spark, input_dir), SQL_BY_FUNCTION[query], input_dir)

    with ThreadPoolExecutor(4) as pool:

        def submit_comparison(query, tables: str) -> Future:
            return pool.submit(compare_with_sql, query, request.getfixturevalue(tables))

        tests = [
            test for test in request.session.items if test.module is request.module
        ]
        yield {test.name: submit_comparison(**test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_FUNCTION)
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, request, query, tables):
    comparisons[request.node.name].result()
