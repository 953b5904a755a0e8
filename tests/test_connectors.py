"""Tests for message brokers and external stores, using fake connectors.

All addresses and credentials are dummy values.
"""

import json
import sys
import uuid
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import MagicMock

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from millrace.plain_sql import get_job_sql
from millrace.plans.wallet import external_store_write
from millrace.sinks.stores import ConnectorStore, FolderStore, SqlWarehouse
from millrace.sources.tables import stream_table
from millrace.sources.topics import Broker, Subscription
from millrace.streaming.log import broker_topic_connect
from millrace.streaming.orders.events import large_orders
from millrace.streaming.runner import Streams
from tests.support import (
    Interrupted,
    assert_matches_sql,
    data_folder,
    make_df,
    interrupt,
    make_message_log,
    rows,
)

# The fake connectors run in Spark's Python workers, which may not be able to import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EchoingBroker(DataSource):
    """Fake source with the Kafka connector's columns that emits its options as one message."""

    def schema(self):
        return """
            key binary, value binary, topic string, partition int, offset bigint,
            timestamp timestamp
        """

    def simpleStreamReader(self, schema):
        return SingleMessageReader(json.dumps(dict(self.options)).encode())


class SingleMessageReader(SimpleDataSourceStreamReader):
    def __init__(self, value):
        self.messages = [
            (b"key", value, "echo", 3, 0, datetime(2024, 3, 1, 12, tzinfo=UTC))
        ]

    def initialOffset(self):
        return {"read": 0}

    def read(self, start):
        return iter(self.messages[start["read"] :]), {"read": 1}

    def readBetweenOffsets(self, start, end):
        return iter(self.messages[start["read"] : end["read"]])


class RecordingBroker(DataSource):
    """Fake Kafka sink that writes messages to the directory ``<bootstrap servers>/<topic>``."""

    def streamWriter(self, schema, overwrite):
        return FilePerMessageWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )


class FilePerMessageWriter(DataSourceStreamWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, iterator):
        self.folder.mkdir(parents=True, exist_ok=True)
        for message in iterator:
            (self.folder / uuid.uuid4().hex).write_text(json.dumps(message.asDict()))
        return WriterCommitMessage()


def test_streaming_job_passes_options_to_connector(spark):
    spark.dataSource.register(EchoingBroker)
    broker = Broker(
        "broker.invalid:9092", {"kafka.security.protocol": "SSL"}, "EchoingBroker"
    )
    settings = {"start_from": "latest", "messages_per_batch": 50, "interval": None}
    result_df = broker_topic_connect(
        spark, "", job="raw_messages", broker=broker, **settings
    )

    (message,) = result_df.collect()
    assert message[:4] == (3, "echo", datetime(2024, 3, 1, 12), "key")
    assert json.loads(message.payload) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "maxoffsetspertrigger": "50",
        "startingoffsets": "latest",
        "subscribepattern": "[^_].*",
    }


def test_streaming_job_publishes_keyed_json_to_topic(
    spark, workspace, inputs, tmp_path
):
    spark.dataSource.register(RecordingBroker)
    order = {"order_id": 9, "order_status": "New", "total_price": 101.0}
    data_dir = inputs(log=make_message_log(spark, ("order_events", 0, order)))
    runner = Streams(
        workspace, None, Broker(str(tmp_path), connector="RecordingBroker")
    )
    large_orders.start(stream_table(spark, data_dir, "log"), runner)
    runner.wait()

    (message,) = (
        json.loads(file.read_text()) for file in (tmp_path / "large_orders").iterdir()
    )
    assert (message["key"], json.loads(message["value"])) == (
        "9",
        {"message_id": 1, **order},
    )


@pytest.mark.parametrize(
    "settings", [{"start_from": "middle"}, {"messages_per_batch": 0}]
)
def test_subscription_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Subscription(**settings)


def test_repr_omits_credentials():
    options = {"password": "made-up"}
    assert "made-up" not in repr(
        [Broker("host", options), ConnectorStore("store", options)]
    )


def test_document_store_upsert_sets_collection_and_key_options():
    store = ConnectorStore("mongodb", {"database": "pay"}, "collection", "idFieldList")
    payments_df = MagicMock()
    store.upsert("payments", payments_df, ["a", "b"])
    payments_df.write.format.assert_called_once_with("mongodb")
    options_mock = payments_df.write.format.return_value.options
    options_mock.assert_called_once_with(
        database="pay", collection="payments", idFieldList="a,b"
    )
    options_mock.return_value.mode.assert_called_once_with("append")


def test_connector_store_overwrites_and_appends(spark, workspace):
    store = ConnectorStore("parquet", table_option="path")
    table_path = workspace.output("numbers")
    store.append(table_path, spark.range(5))
    store.overwrite(table_path, spark.range(1))
    store.append(table_path, spark.range(2))
    assert rows(store.read(spark, table_path)) == [(0,), (0,), (1,)]


def test_append_only_connector_rejects_upsert_before_writing(
    spark, workspace, monkeypatch
):
    store = ConnectorStore("parquet", table_option="path")
    monkeypatch.setattr(store, "_save", interrupt)
    with pytest.raises(ValueError, match="only append"):
        store.upsert("numbers", spark.range(1), ["id"])
    with pytest.raises(ValueError, match="only append"):
        external_store_write(spark, data_folder("sf0.001"), workspace, store=store)


def test_retry_after_failed_upsert_does_not_duplicate_log_rows(
    spark, workspace, monkeypatch
):
    data_dir = data_folder("sf0.001")
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(FolderStore, "upsert", interrupt)
        external_store_write(spark, data_dir, workspace)
    result_df = external_store_write(spark, data_dir, workspace)
    assert_matches_sql(result_df, get_job_sql(external_store_write), data_dir)


def test_warehouse_upsert_merges_staging_table(spark, monkeypatch):
    with duckdb.connect() as connection:

        def save_to_duckdb(table, df, mode):
            connection.register("written", df.toArrow())
            create_clause = (
                "OR REPLACE TABLE" if mode == "overwrite" else "TABLE IF NOT EXISTS"
            )
            connection.execute(
                f"CREATE {create_clause} {table} AS SELECT * FROM written"
            )

        warehouse = SqlWarehouse(execute=connection.execute)
        monkeypatch.setattr(warehouse, "_save", save_to_duckdb)
        for batch in ([(1, "a"), (2, "b")], [(2, None), (3, "c")]):
            warehouse.upsert(
                "facts", make_df(spark, "id int, order string", batch), ["id"]
            )
        actual = connection.sql("SELECT * FROM facts ORDER BY id").fetchall()
    assert actual == [(1, "a"), (2, None), (3, "c")]
