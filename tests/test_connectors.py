"""Tests for the Kafka topic and MongoDB store using fake, file-backed connectors."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tapwarden.operators.labels import ClassDictionary
from tapwarden.plans.detection import DetectorFolder
from tapwarden.queries import inputs, scoring
from tapwarden.settings import StreamSettings
from tapwarden.sources.topics import KafkaTopic
from tapwarden.streaming.publisher import publish_flows


@pytest.fixture
def connectors(spark) -> None:
    """Register fake Kafka and MongoDB data sources that treat server addresses as directories."""

    class Producer(DataSourceWriter):
        def __init__(self, options):
            assert (options["kafka.acks"], options["kafka.retries"]) == ("1", "3")
            self.log = Path(options["kafka.bootstrap.servers"], options["topic"])

        def write(self, rows):
            self.log.write_text("".join(f"{row.value}\n" for row in rows))
            return WriterCommitMessage()

    class Consumer(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert options["startingOffsets"] == "latest"
            self.log = Path(options["kafka.bootstrap.servers"], options["subscribe"])
            self.limit = int(options["maxOffsetsPerTrigger"])

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            unread = list(enumerate(self.log.read_bytes().splitlines()))[
                start["next"] :
            ]
            records = [(value, i % 3, i // 3, datetime.now()) for i, value in unread]
            batch = records[: self.limit]
            return iter(batch), {"next": start["next"] + len(batch)}

    class Broker(DataSource):
        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def writer(self, schema, overwrite):
            return Producer(self.options)

        def simpleStreamReader(self, schema):
            return Consumer(self.options)

    class Upserter(DataSourceWriter):
        def __init__(self, options):
            assert (options["operationType"], options["upsertDocument"]) == (
                "replace",
                "true",
            )
            self.prefix = f"{options['connection.uri']}/{options['collection']}"

        def write(self, rows):
            for row in rows:
                Path(f"{self.prefix}-{row['_id']}").write_text(json.dumps(row.asDict()))
            return WriterCommitMessage()

    class Mongo(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def writer(self, schema, overwrite):
            return Upserter(self.options)

    # Spark resolves data sources in the active session, the last one to create a DataFrame.
    spark.createDataFrame([], "unused int")
    spark.dataSource.register(Broker)
    spark.dataSource.register(Mongo)


def test_streams_flows_from_kafka_to_mongodb(
    spark, odd_dir, tmp_path, folder, connectors
):
    test_df = inputs.split(spark, odd_dir, "test")
    topic = KafkaTopic(str(tmp_path), connector="Broker")
    assert (
        publish_flows(test_df, ClassDictionary.load(spark, odd_dir), topic).sent
        == test_df.count()
    )

    stores = DetectorFolder(spark, folder, mongo_uri=str(tmp_path))
    settings = StreamSettings(trigger_seconds=0.1, intake_limit=test_df.count() - 1)
    query = stores.start(stores.detector(odd_dir), topic, settings)
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    predictions, alerts = (
        [
            json.loads(path.read_text())
            for path in sorted(tmp_path.glob(f"{collection}-*"))
        ]
        for collection in ("predictions", "alerts")
    )
    expected = scoring.score_logistic(spark, odd_dir).where("split = 'test'").collect()
    assert sorted(doc["prediction"] for doc in predictions) == sorted(
        row.prediction for row in expected
    )
    assert {doc["batch_id"] for doc in predictions} == {0, 1}
    assert alerts == [doc for doc in predictions if doc["is_attack"]]
