"""Publish stored flows to the traffic topic."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tapwarden.operators.labels import ClassDictionary
from tapwarden.operators.sampling import sample_flows
from tapwarden.sources.topics import Topic
from tapwarden.streaming.messages import encode_messages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Message count and throughput. ``failed`` is always 0, since a failed publish raises."""

    sent: int
    per_second: float
    failed: int = 0


def publish_flows(
    flows: DataFrame, classes: ClassDictionary, topic: Topic, max_records: int = 0
) -> PublishReport:
    """Publish one message per flow, randomly sampling ``max_records`` flows if it is nonzero.

    Spark retries a task whose sends fail, and raises an error once the retries are exhausted.
    """
    if max_records:
        flows = sample_flows(flows, max_records)
    observation = Observation()
    messages = encode_messages(flows, classes).observe(
        observation, F.count("payload").alias("sent")
    )
    start_time = time.perf_counter()
    topic.append(messages)
    sent_count = observation.get["sent"]
    report = PublishReport(sent_count, sent_count / (time.perf_counter() - start_time))
    log.info("%s", report)
    return report
