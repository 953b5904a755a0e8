"""Reach, coverage and deduplication of the raw ad events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.nulls import all_not_null
from millrace.operators.encoding import dictionary_encode
from millrace.operators.skew import HotKeys
from millrace.session import run_concurrently
from millrace.sinks.exports import export_with_max_file_size
from millrace.sources.tables import read_table
from millrace.workspace import Workspace


def campaign_names_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """List campaign names for each place with more than one, sorted descending and joined by '<->'.

    Events are pre-aggregated by name so that only each place's distinct names are collected;
    collecting them directly would sort every event. Names are dictionary-encoded for the shuffle.
    """
    events, decode = dictionary_encode(
        read_table(spark, data_dir, "ad_events"), "campaign_name"
    )
    per_name = events.groupBy("place_id", "campaign_name").count()
    names = F.sort_array(
        F.transform(F.collect_list("campaign_name"), decode), asc=False
    )
    per_place = per_name.groupBy("place_id").agg(
        F.sum("count").alias("events"),
        F.count("campaign_name").alias("campaign_count"),
        F.array_join(names, "<->").alias("campaign_names"),
    )
    return per_place.filter("campaign_count > 1")


def campaign_reach_approx(
    spark: SparkSession, data_dir: str, *, relative_error: float = 0.02
) -> DataFrame:
    """Estimate each campaign's distinct users, per day and overall (with a null date).

    Only fixed-size HyperLogLog++ sketches are shuffled, not user IDs. ``relative_error`` is the
    maximum relative standard deviation of an estimate. Event counts are exact.
    """
    events = read_table(spark, data_dir, "ad_events").select(
        "campaign_id", F.to_date("event_time").alias("event_date"), "user_id"
    )
    keys = ["campaign_id", "event_date"]
    valid_events = events.filter(all_not_null(*events.columns))
    return valid_events.groupingSets([keys, ["campaign_id"]], *keys).agg(
        F.count("*").alias("events"),
        F.approx_count_distinct("user_id", relative_error).alias("reach"),
    )


def write_deduplicated_events(
    events: DataFrame, path: str, max_file_bytes: int
) -> DataFrame:
    """Overwrite ``path`` with the deduplicated events, partitioned by date, and read them back.

    A single shuffle on date and a row-hash salt co-locates duplicates and leaves each task few
    dates to write. Heavily duplicated rows are deduplicated before that shuffle.
    """
    dated_events = events.withColumn("event_date", F.to_date("event_time"))
    samplers = (
        partial(HotKeys.sampled, dated_events, keys)
        for keys in (["event_date"], events.columns)
    )
    hot_dates, hot_rows = run_concurrently(events.sparkSession, *samplers)
    if hot_rows.pieces:
        dated_events = dated_events.filter(~hot_rows.is_hot()).union(
            dated_events.filter(hot_rows.is_hot()).distinct()
        )
    salted = dated_events.withColumn(
        "share", hot_dates.piece(F.xxhash64(*events.columns))
    )
    deduplicated = salted.repartition("event_date", "share").distinct().drop("share")
    return export_with_max_file_size(deduplicated, path, ["event_date"], max_file_bytes)


def ad_events_deduplicate_write(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    max_file_bytes: int = 512 << 20,
) -> DataFrame:
    """Deduplicate the ad events and write them partitioned by date, with a maximum file size.

    Returns the number of rows read, stored and removed per date and campaign.
    """
    workspace = workspace or Workspace.fresh(spark)
    events = read_table(spark, data_dir, "ad_events")
    stored = write_deduplicated_events(
        events, workspace.output("ad_events"), max_file_bytes
    )
    keys = ["event_date", "campaign_id"]
    input_rows = events.select(F.to_date("event_time"), "campaign_id", F.lit(False))
    combined = input_rows.union(stored.select(*keys, F.lit(True))).toDF(
        *keys, "is_stored"
    )
    counts = combined.groupBy(*keys).agg(
        F.count_if(~F.col("is_stored")).alias("rows_in"),
        F.count_if("is_stored").alias("rows_stored"),
    )
    return counts.withColumn("repeats_removed", F.col("rows_in") - F.col("rows_stored"))
