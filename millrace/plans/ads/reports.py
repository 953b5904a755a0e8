"""Hourly event counts per campaign, broken down by operating system, store or gender.

Each report overwrites a JSON directory, with the counts nested under ``event``, and registers that
directory as a table. The jobs return that table with the counts flattened.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import sum_or_zero
from millrace.operators.joins import explode_memberships, salted_join
from millrace.session import materialize
from millrace.sinks.exports import export
from millrace.sources.feeds import Feed
from millrace.sources.fields import TEXT
from millrace.sources.tables import read_table
from millrace.workspace import Workspace

STORES = Feed("ad_stores", "json", {"store_name": TEXT, "place_ids": [TEXT]})
USERS = Feed(
    "ad_users",
    "json",
    {
        "user_id": TEXT,
        "country": TEXT,
        "gender": TEXT,
        "age_group": TEXT,
        "category": [TEXT],
    },
)

# Maps each report column to the event type it counts.
COUNTED_TYPES = {"impression": "impression", "click": "click", "video_ad": "video ad"}
CAMPAIGN_HOUR = ["campaign_id", "event_date", "event_hour"]


def _read_hourly_events(
    spark: SparkSession, data_dir: str, dimension: str
) -> DataFrame:
    """Read events with their date and hour. A null event time gives a null date and hour 0."""
    return read_table(spark, data_dir, "ad_events").select(
        "campaign_id",
        F.to_date("event_time").alias("event_date"),
        F.coalesce(F.hour("event_time"), F.lit(0)).alias("event_hour"),
        dimension,
        "event_type",
    )


def _count_events_by(
    events: DataFrame, dimension: str, weight: str | None = None
) -> DataFrame:
    """Pivot event types into columns with a single aggregation."""
    row_weight = F.col(weight) if weight else F.lit(1)
    counts = [
        sum_or_zero(F.when(F.col("event_type") == event_type, row_weight)).alias(name)
        for name, event_type in COUNTED_TYPES.items()
    ]
    return events.groupBy(*CAMPAIGN_HOUR, dimension).agg(*counts)


def _publish_report(
    report: DataFrame, workspace: Workspace | None, name: str
) -> DataFrame:
    workspace = workspace or Workspace.fresh(report.sparkSession)
    keys = [column for column in report.columns if column not in COUNTED_TYPES]
    nested = report.select(*keys, F.struct(*COUNTED_TYPES).alias("event"))
    export(nested, workspace.output(name), "json")
    table = workspace.database.expose(
        name, workspace.output(name), "json", nested.schema
    )
    return table.select(*keys, "event.*")


def campaign_events_by_os(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report hourly event counts per campaign and operating system.

    Counts impressions, clicks and video ads, including duplicates; an hour with only other event
    types has zero counts. The report is written as JSON, registered as a table and returned.
    """
    report = _count_events_by(
        _read_hourly_events(spark, data_dir, "os_type"), "os_type"
    )
    return _publish_report(report, workspace, "campaign_events_by_os")


def campaign_events_by_store(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report hourly event counts per campaign and store.

    An event counts once for each store record that lists its place. Events are aggregated by place
    before the join, so a high-volume place fans out counts rather than raw events. Places shared by
    many stores are salted to avoid skew.
    """
    store_places = explode_memberships(
        STORES.read(spark, data_dir), "place_ids", "place_id"
    )
    stores = materialize(store_places.groupBy("place_id", "store_name").count())
    per_place = _count_events_by(
        _read_hourly_events(spark, data_dir, "place_id"), "place_id"
    )
    report = (
        salted_join(stores, per_place, ["place_id"])
        .groupBy(*CAMPAIGN_HOUR, "store_name")
        .agg(
            *(F.sum(F.col(name) * F.col("count")).alias(name) for name in COUNTED_TYPES)
        )
    )
    return _publish_report(report, workspace, "campaign_events_by_store")


def campaign_events_by_gender(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report hourly event counts per campaign and user gender.

    Counts impressions, clicks and video ads, so that targeting can be checked. An event counts once
    per matching user profile; events with no matching profile are excluded.
    """
    users = USERS.only("user_id", "gender").read(spark, data_dir)
    profiles = users.groupBy("user_id", "gender").count()
    events = _read_hourly_events(spark, data_dir, "user_id").filter(
        "user_id IS NOT NULL"
    )
    report = _count_events_by(
        salted_join(events, profiles, ["user_id"]), "gender", weight="count"
    )
    return _publish_report(report, workspace, "campaign_events_by_gender")
