"""Quarantine invalid messages with a reject reason, so that they don't fail a job."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.files import BatchFolder
from millrace.functions.numbers import first_matching_label
from millrace.session import run_concurrently
from millrace.sources.fields import WELL_FORMED
from millrace.streaming.runner import Streams
from millrace.warehouse.snapshots import Run
from millrace.workspace import Workspace

REJECT_REASON = "reject_reason"
REJECT_COLUMNS = {
    "message_id": "bigint",
    "arrived_at": "timestamp_ntz",
    "payload": "string",
    REJECT_REASON: "string",
}


def with_reject_reason(
    parsed_df: DataFrame, reject_rules: Mapping[str, Column]
) -> DataFrame:
    """Add the first matching reject reason, checking 'malformed' first; null for valid messages."""
    return parsed_df.withColumn(
        REJECT_REASON,
        first_matching_label({"malformed": ~F.col(WELL_FORMED), **reject_rules}),
    )


def divert_rejects(streams: Streams, name: str, validated_df: DataFrame) -> DataFrame:
    """Append rejected messages to the ``<name>_rejected`` output and return the valid ones."""
    streams.append(f"{name}_rejected", _rejected(validated_df))
    return _filter_valid(validated_df)


def write_valid_and_rejected(
    streams: Streams,
    name: str,
    validated_df: DataFrame,
    write_fn: Callable[[DataFrame, Run], None],
) -> None:
    """For each batch, call ``write_fn(valid_df, run)`` and write rejects to ``<name>_rejected``."""
    workspace = streams.workspace
    rejects_folder = _reject_folder(workspace, name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            workspace.spark,
            lambda: write_fn(_filter_valid(batch_df), Run(name, batch_id)),
            lambda: rejects_folder.add(_rejected(batch_df), batch_id),
        )

    streams.for_each_batch(name, validated_df, write_batch, reused=True)


def read_rejects(workspace: Workspace, name: str) -> DataFrame:
    """Read the messages that ``write_valid_and_rejected`` has quarantined so far."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in REJECT_COLUMNS.items()
    )
    return _reject_folder(workspace, name).read(schema)


def _reject_folder(workspace: Workspace, name: str) -> BatchFolder:
    return BatchFolder(workspace.spark, workspace.output(f"{name}_rejected"))


def _filter_valid(df: DataFrame) -> DataFrame:
    return df.filter(F.col(REJECT_REASON).isNull()).drop(
        "payload", WELL_FORMED, REJECT_REASON
    )


def _rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.col(REJECT_REASON).isNotNull()).select(*REJECT_COLUMNS)
