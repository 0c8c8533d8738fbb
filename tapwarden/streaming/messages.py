"""Serialize flows to and from JSON messages, for both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapwarden.functions.arrays import array_of, literal_array, count_nulls, quoted
from tapwarden.functions.cells import is_blank, nullify_non_finite
from tapwarden.operators.labels import ClassDictionary

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def encode_messages(flows: DataFrame, classes: ClassDictionary) -> DataFrame:
    """Encode each flow as a message with a JSON ``payload`` of its columns and ``label_name``.

    Null fields are written explicitly. NaN and infinity are not valid JSON, so they become null.
    """

    def build_field_sql(name: str, dtype: str) -> str:
        column = quoted(name)
        if name == "label_idx":
            return f"CAST({column} AS bigint) AS {column}"
        if dtype in ("double", "float"):
            return f"IF(abs({column}) < double('inf'), {column}, NULL) AS {column}"
        return column

    labelled = flows.drop("split").withColumn(
        "label_name", classes.name_of(F.col("label_idx"))
    )
    record = F.expr(
        f"struct({', '.join(build_field_sql(*column) for column in labelled.dtypes)})"
    )
    return labelled.select(
        F.col("flow_id").alias("message_id"),
        F.current_timestamp().alias("sent_at"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("payload"),
    )


def describe_payloads(messages: DataFrame) -> DataFrame:
    """Return each payload with its flow ID, label, field count and null count."""
    fields = F.col("fields")
    return messages.withColumn(
        "fields", F.from_json("payload", "map<string, string>")
    ).select(
        fields["flow_id"].cast("bigint").alias("flow_id"),
        "payload",
        fields["label_idx"].cast("bigint").alias("label_idx"),
        fields["label_name"].alias("label_name"),
        F.size(fields).alias("field_count"),
        count_nulls(F.map_values(fields)).alias("null_fields"),
    )


def _parse_payload(field_types: Mapping[str, str]) -> Column:
    """Parse the payload with the given field types, between two sentinels in an ``items`` array.

    Spark's parser accepts trailing text after a complete object. Inside an array, such text causes
    a syntax error or displaces a sentinel. The sentinels contain the payload's hash, so a payload
    cannot forge them.
    """
    record_ddl = ", ".join(
        f"{quoted(name)} {dtype}" for name, dtype in field_types.items()
    )
    sentinel = F.concat(F.lit('{"label_idx":'), F.xxhash64("payload"), F.lit("}"))
    parts = [
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        F.col("payload"),
        F.lit(","),
        sentinel,
        F.lit("]}"),
    ]
    schema = f"items array<struct<{record_ddl}>>, faulty string"
    return F.from_json(F.concat(*parts), schema, _STRICT_JSON_OPTIONS)


def _is_single_json_object(items: Column) -> Column:
    first, last = (F.get(items, i)["label_idx"].try_cast("bigint") for i in (0, 2))
    sentinels_match = (first == F.xxhash64("payload")) & (last == first)
    return F.coalesce(sentinels_match & F.get(items, 1).isNotNull(), F.lit(False))


def _fields_to_array(struct_name: str, field_names: Sequence[str]) -> Column:
    return array_of(f"{struct_name}.{quoted(name)}" for name in field_names)


def _cast_if_type_matches(value: Column, type_pattern: str, target_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(f"^({type_pattern})"),
        value.try_cast(target_type),
    )


def decode_messages(messages: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``features``, ``label_idx``, ``label_name`` and ``is_object`` from each ``payload``.

    A feature is null unless its top-level field is a finite JSON number, and ``label_idx`` is null
    unless it is an integer literal. An invalid field does not affect other fields, and a malformed
    message does not fail the query.

    When Spark's parser cannot read a field, it continues and keeps any earlier value for that key.
    Those few messages are reparsed as variants, skipping ``label_name``, so that the last value of
    a duplicate key is always used and malformed strings are detected.
    """
    numeric_fields = dict.fromkeys(features, "double") | {"label_idx": "bigint"}
    items = F.col("parsed.items")
    reparsed_items = F.col("reparsed.items")
    is_corrupt = F.col("parsed.faulty").isNotNull()
    reparsed = F.when(
        is_corrupt & _is_single_json_object(items),
        _parse_payload(dict.fromkeys(numeric_fields, "variant")),
    )
    is_object = _is_single_json_object(items) & (
        ~is_corrupt | _is_single_json_object(reparsed_items)
    )

    reparsed_features = F.transform(
        _fields_to_array("untyped", features),
        lambda value: _cast_if_type_matches(value, "BIGINT|DECIMAL|DOUBLE", "double"),
    )
    reparsed_label_idx = _cast_if_type_matches(
        F.col("untyped.label_idx"), "BIGINT", "bigint"
    )
    values = F.when(is_corrupt, reparsed_features).otherwise(
        _fields_to_array("typed", features)
    )
    decoded = F.struct(
        nullify_non_finite(values).alias("features"),
        F.when(is_corrupt, reparsed_label_idx)
        .otherwise(F.col("typed.label_idx"))
        .alias("label_idx"),
        F.col("typed.label_name").alias("label_name"),
        "is_object",
    )
    return (
        messages.withColumn(
            "parsed", _parse_payload(numeric_fields | {"label_name": "string"})
        )
        .withColumn("reparsed", reparsed)
        .withColumn("is_object", is_object)
        .withColumn("typed", F.when(F.col("is_object"), F.get(items, 1)))
        .withColumn("untyped", F.when(F.col("is_object"), F.get(reparsed_items, 1)))
        # The generator blocks predicate pushdown, which would parse the payload again.
        .select(*messages.columns, F.inline(F.array(decoded)))
    )


def is_scorable() -> Column:
    """Return whether a decoded message has all of its features."""
    return F.forall("features", lambda value: value.isNotNull())


def get_rejected_messages(decoded: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return messages that cannot be scored, with the ``reason`` and missing-feature details."""
    is_object = F.col("is_object")
    feature_names = literal_array(features, "string")
    missing_features = F.filter(
        feature_names, lambda _, i: F.get("features", i).isNull()
    )
    reason = (
        F.when(is_blank(F.col("payload")), "empty")
        .when(~is_object, "malformed")
        .otherwise("missing_feature")
    )
    return decoded.where(~is_scorable()).select(
        "message_id",
        reason.alias("reason"),
        F.when(is_object, F.size(missing_features)).alias("missing_features"),
        F.when(is_object, F.get(missing_features, 0)).alias("first_missing"),
        "payload",
    )
