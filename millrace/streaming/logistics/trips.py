"""The truck trips table, deduplicated by booking ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.dedup import first_per_key
from millrace.operators.merge import MergeRule
from millrace.sources.fields import DOUBLE, TEXT
from millrace.sources.topics import ARRIVAL_ORDER, Topic
from millrace.streaming.jobs import consumes
from millrace.streaming.rejects import write_valid_and_rejected, with_reject_reason
from millrace.streaming.runner import ResultFn, Streams
from millrace.warehouse.snapshots import Run
from millrace.warehouse.versioned import VersionedTable
from millrace.workspace import Workspace

TRIP_TEXT_COLUMNS = ["gps_provider", "vehicle_no", "origin", "destination"]
TRIPS = Topic(
    "trips",
    {
        "booking_id": TEXT,
        **dict.fromkeys(TRIP_TEXT_COLUMNS, TEXT),
        "distance_km": DOUBLE,
    },
)


def get_trip_table(workspace: Workspace) -> VersionedTable:
    """Return the ``trips`` table, keyed by booking ID."""
    return workspace.table("trips", ["booking_id"])


@consumes(TRIPS)
def truck_trips(messages: DataFrame, streams: Streams) -> ResultFn:
    """Insert new bookings into the ``trips`` table and quarantine invalid messages.

    An existing trip is overwritten only by an out-of-order message that arrived before it.
    """
    reject_rules = {"booking_id is missing or not text": F.col("booking_id").isNull()}
    validated_df = with_reject_reason(TRIPS.parse(messages), reject_rules).fillna(
        "unknown value", TRIP_TEXT_COLUMNS
    )
    columns = ["booking_id", *ARRIVAL_ORDER, *TRIP_TEXT_COLUMNS, "distance_km"]
    table = get_trip_table(streams.workspace)
    table.create(validated_df.select(*columns).schema)

    def merge_trips(trips: DataFrame, run: Run) -> None:
        deduplicated_df = first_per_key(trips, table.keys, ARRIVAL_ORDER).select(
            *columns
        )
        table.merge(deduplicated_df, run, rule=MergeRule.earliest_wins(ARRIVAL_ORDER))

    write_valid_and_rejected(streams, "trips", validated_df, merge_trips)
    return lambda: table.read().drop("arrived_at")


def truck_trips_insert_once(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Deduplicate truck trips by booking ID, keeping the earliest arrival.

    Messages with a missing or non-string booking ID are quarantined. Other missing string fields
    default to 'unknown value'. Returns the trips table.
    """
    return truck_trips.backfill(spark, data_dir, workspace)


def truck_trips_per_provider(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Update the trips table and count trips per GPS provider."""
    trips = truck_trips.backfill(spark, data_dir, workspace)
    return trips.groupBy("gps_provider").agg(F.count("*").alias("trips"))


def truck_trips_of_vehicle(workspace: Workspace, *, vehicle_no: str) -> DataFrame:
    """Look up the stored trips for a vehicle."""
    return get_trip_table(workspace).read().filter(F.col("vehicle_no") == vehicle_no)
