"""Tests for dataset, topic, database and catalog sources."""

import pytest

from tests.support import get_physical_plan
from tieweave.jobs import serving
from tieweave.operators.lookups import get_user_records
from tieweave.plans.literals import create_literal_df
from tieweave.schemas import MESSAGES
from tieweave.sources.dataset import Dataset, MissingTableError
from tieweave.sources.tables import SchemaMismatchError
from tieweave.sources.topics import (
    ArchivedTopic,
    TextTopic,
    from_kafka_records,
    open_topic,
)


def test_lookup_reads_catalog_table_without_aggregating(spark):
    rows = [(5, 1, 2), (1, 5, 2), (5, 1, 7), (5, 5, 2), (2, 3, 9)]
    create_literal_df(
        spark, rows, "source_user long, friend long, connection_strength long"
    ).createOrReplaceTempView("ties")
    assert serving.lookup(spark, "ties", 5).collect() == [
        (1, 7, 1),
        (1, 2, 2),
        (5, 2, 3),
    ]
    assert serving.lookup(spark, "ties", 6).isEmpty()


def test_lookup_raises_on_missing_table_or_schema_mismatch(spark, tmp_path, small_data):
    for table in ("no_such_table", str(tmp_path / "absent"), str(tmp_path)):
        with pytest.raises(MissingTableError):
            serving.lookup(spark, table, 5)
    with pytest.raises(SchemaMismatchError):
        serving.lookup(spark, f"{small_data}/user_features.parquet", 5)


def test_lookup_pushes_down_user_filter_and_prunes_columns(spark, small_data):
    plan = get_physical_plan(
        get_user_records(Dataset(spark, small_data).read("stored_connections"), 5)
    )
    assert "PushedFilters: [Or(EqualTo(source_user,5),EqualTo(friend,5))]" in plan
    assert "batch_id" not in plan


def test_open_topic_infers_type_from_address(spark):
    assert isinstance(open_topic(spark, "/topics/edges"), TextTopic)
    assert isinstance(open_topic(spark, "/topics/edges.parquet/"), ArchivedTopic)
    with pytest.raises(ValueError, match="kafka://BROKERS/TOPIC"):
        open_topic(spark, "kafka://broker.invalid:9092")


def test_kafka_options(spark):
    # The broker hostnames are placeholders.
    topic = open_topic(spark, "kafka://a.invalid:9092,b.invalid:9092/edges")
    brokers = {"kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092"}
    live_options = {
        **brokers,
        "subscribe": "edges",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert (
        live_options.items()
        <= topic.reader_options(skip_backlog=True, batch_limit=500).items()
    )
    assert (
        topic.reader_options(skip_backlog=False, batch_limit=None)["startingOffsets"]
        == "earliest"
    )
    assert topic.writer_options() == {**brokers, "topic": "edges", "kafka.acks": "1"}


def test_kafka_records_convert_to_message_schema(spark):
    records = create_literal_df(
        spark,
        [],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    assert (
        from_kafka_records(records).dtypes
        == create_literal_df(spark, [], MESSAGES).dtypes
    )


@pytest.fixture(scope="module")
def database(spark):
    """Create an embedded Derby table with clustered timestamps and a few distant outliers."""
    rows = [(1_743_000_000_000 + hour * 3_600_000, "chat") for hour in range(400)]
    rows += [(None, None), (-5, ""), (1_743_000_000, " Chat"), (1_743_000_000, " Chat")]
    url = "jdbc:derby:memory:sources_test"
    create_literal_df(spark, rows, "EVENT_MS long, KIND string").write.jdbc(
        f"{url};create=true", "edges"
    )
    return url, rows
