"""Enriched flight bookings, with aggregates by route and by booking country.

Each job reads from the archive, or from the dated files in ``landing``, and overwrites one table in
the given environment's database.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import first_matching_label
from millrace.plans.ingest.dated import resolve_records_folder
from millrace.sources.feeds import Feed
from millrace.sources.fields import DOUBLE, INT, TEXT
from millrace.workspace import Workspace

FLIGHTS = Feed(
    "flights",
    "csv",
    {
        "num_passengers": INT,
        "sales_channel": TEXT,
        "purchase_lead": INT,
        "length_of_stay": INT,
        "flight_day": TEXT,
        "route": TEXT,
        "booking_origin": TEXT,
        "wants_extra_baggage": INT,
        "flight_duration": DOUBLE,
        "booking_complete": INT,
    },
)


def read_enriched_bookings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read bookings and add a weekend flag, a lead-time category and completions per passenger."""
    lead_days = F.col("purchase_lead")
    lead_time_bands = {"Last-Minute": lead_days < 7, "Short-Term": lead_days < 30}
    return (
        FLIGHTS.read(spark, archive_dir)
        .drop("file_date")
        .withColumns(
            {
                "is_weekend": F.when(
                    F.col("flight_day").isin("Sat", "Sun"), 1
                ).otherwise(0),
                "lead_time_category": first_matching_label(
                    lead_time_bands, "Long-Term"
                ),
                "booking_success_rate": F.try_divide(
                    "booking_complete", "num_passengers"
                ),
            }
        )
    )


def flight_bookings_transform(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    environment: str = "dev",
    table: str = "flight_bookings",
    landing: str | None = None,
) -> DataFrame:
    """Overwrite the flight bookings analytics table with typed and derived columns.

    Flights on 'Sat' or 'Sun' are weekend flights. A lead time under 7 days is last-minute, under 30
    is short-term, and anything else is long-term. The success rate is completions per passenger, or
    null if there are no passengers. Returns the table.
    """
    workspace = workspace or Workspace.fresh(spark)
    bookings = read_enriched_bookings(
        spark, resolve_records_folder(workspace, data_dir, landing)
    )
    return workspace.environment(environment).database.replace(table, bookings)


def flight_route_insights(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    environment: str = "dev",
    table: str = "route_insights",
    landing: str | None = None,
) -> DataFrame:
    """Overwrite the table of booking count, average flight duration and average stay per route.

    Includes bookings that were not completed. Averages ignore nulls. Returns the table.
    """
    workspace = workspace or Workspace.fresh(spark)
    bookings = read_enriched_bookings(
        spark, resolve_records_folder(workspace, data_dir, landing)
    )
    insights = bookings.groupBy("route").agg(
        F.count("*").alias("total_bookings"),
        F.avg("flight_duration").alias("avg_flight_duration"),
        F.avg("length_of_stay").alias("avg_stay_length"),
    )
    return workspace.environment(environment).database.replace(table, insights)


def flight_origin_insights(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    environment: str = "dev",
    table: str = "origin_insights",
    landing: str | None = None,
) -> DataFrame:
    """Publish the booking count, success rate and average purchase lead time per booking country.

    The success rate is the average of the per-booking rates, not a ratio of sums.
    """
    workspace = workspace or Workspace.fresh(spark)
    bookings = read_enriched_bookings(
        spark, resolve_records_folder(workspace, data_dir, landing)
    )
    insights = bookings.groupBy("booking_origin").agg(
        F.count("*").alias("total_bookings"),
        F.avg("booking_success_rate").alias("success_rate"),
        F.avg("purchase_lead").alias("avg_purchase_lead"),
    )
    return workspace.environment(environment).database.replace(table, insights)
