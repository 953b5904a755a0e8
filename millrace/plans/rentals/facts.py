"""The rental fact table load and a price report on the raw rentals."""

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.numbers import MONEY_TYPE
from millrace.functions.times import date_key, is_in_dates
from millrace.operators.dimensions import was_current_on
from millrace.plans.ingest.dated import resolve_records_folder
from millrace.plans.rentals.dimensions import extend_dimension, update_customers
from millrace.plans.rentals.feeds import CARS, LOCATIONS, RENTALS
from millrace.session import run_concurrently
from millrace.sources.feeds import Feed, LineCounts, count_lines_per_day
from millrace.sources.tables import count_rows_per_delivery, read_table
from millrace.warehouse.snapshots import Run
from millrace.workspace import Workspace

KEYS_SCHEMA = """
    record_id bigint, rental_id string, customer_key bigint, car_key bigint,
    pickup_location_key bigint, dropoff_location_key bigint
"""
MEASURES_SCHEMA = f"""
    start_date_key int, end_date_key int, amount decimal(12,2), quantity int,
    rental_duration_days int, total_rental_amount {MONEY_TYPE}, average_daily_rental_amount {MONEY_TYPE},
    is_long_rental boolean
"""
LONG_RENTAL_DAYS = 7


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables, with lookups between their natural and surrogate keys."""

    customers: DataFrame
    cars: DataFrame
    locations: DataFrame

    def _location(self, role: str) -> DataFrame:
        return self.locations.select(
            F.col("location_name").alias(f"{role}_location"),
            F.col("location_id").alias(f"{role}_location_id"),
            F.col("location_key").alias(f"{role}_location_key"),
        )

    def with_keys(self, rentals: DataFrame) -> DataFrame:
        """Add surrogate keys as of each rental's file date. Rentals of unknown cars are dropped."""
        customer_versions = self.customers.withColumnRenamed("customer_id", "listed_id")
        as_of_condition = (F.col("customer_id") == F.col("listed_id")) & was_current_on(
            F.col("file_date")
        )
        return (
            rentals.join(self.cars, ["make", "model", "year"])
            .join(self._location("pickup"), "pickup_location", "left")
            .join(self._location("dropoff"), "dropoff_location", "left")
            .join(customer_versions, as_of_condition, "left")
        )

    def with_natural_ids(self, facts: DataFrame) -> DataFrame:
        """Add the natural keys of the dimension members that the facts reference."""
        return (
            facts.join(self.cars.select("car_key", "car_id"), "car_key")
            .join(self._location("pickup"), "pickup_location_key", "left")
            .join(self._location("dropoff"), "dropoff_location_key", "left")
            .join(
                self.customers.select("customer_key", "customer_id"),
                "customer_key",
                "left",
            )
        )


def compute_rental_measures(records: DataFrame) -> DataFrame:
    """Flatten rentals, drop rows with any null field, and add date keys, duration and amounts."""
    flattened = records.select("*", "car.*", "rental_period.*", "rental_location.*")
    valid_rentals = flattened.drop("car", "rental_period", "rental_location").dropna()
    duration_days = F.datediff("end_date", "start_date")
    total = (F.col("amount") * F.col("quantity")).try_cast(MONEY_TYPE)
    return valid_rentals.withColumns(
        {
            "start_date_key": date_key("start_date"),
            "end_date_key": date_key("end_date"),
            "rental_duration_days": duration_days,
            "total_rental_amount": total,
            "average_daily_rental_amount": F.try_divide(total, duration_days).cast(
                MONEY_TYPE
            ),
            "is_long_rental": duration_days > LONG_RENTAL_DAYS,
        }
    ).drop("start_date", "end_date")


def update_dimensions(
    workspace: Workspace,
    customer_feed: DataFrame,
    source_dir: str,
    line_counts: LineCounts,
    run_date: date | None,
) -> Dimensions:
    """Update the customer, car and location dimensions concurrently."""

    def load_dimension(feed: Feed, entity: str) -> DataFrame:
        records = feed.read(workspace.spark, source_dir).select(*feed.layout)
        table = workspace.table(f"rental_{feed.name}")
        run = Run("lines", line_counts[feed.name].total())
        return extend_dimension(table, records, f"{entity}_id", f"{entity}_key", run)

    updated = run_concurrently(
        workspace.spark,
        lambda: update_customers(workspace, customer_feed, run_date).read(),
        lambda: load_dimension(CARS, "car"),
        lambda: load_dimension(LOCATIONS, "location"),
    )
    return Dimensions(*updated)


def _count_inputs_per_day(
    line_counts: LineCounts, customer_counts: Counter[date]
) -> dict[date, int]:
    """For each rental file date, count the source rows that its facts depend on."""
    shared_count = line_counts[CARS.name].total() + line_counts[LOCATIONS.name].total()
    return {
        day: rental_count
        + shared_count
        + sum(count for file_date, count in customer_counts.items() if file_date <= day)
        for day, rental_count in line_counts[RENTALS.name].items()
    }


def rental_fact_load(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    run_date: date | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Validate daily rentals, derive their measures and load them into the fact table.

    Processes ``run_date``, or all pending dates, from the archive or the dated files in
    ``landing``. The load is idempotent: a date's partition is overwritten only if more rental or
    dimension rows have arrived for it. The table stores surrogate keys, using the customer version
    that was current on the file date. Returns the facts with those keys resolved to natural keys.
    """
    workspace = workspace or Workspace.fresh(spark)
    source_dir = resolve_records_folder(workspace, data_dir, landing)
    customer_feed = read_table(spark, data_dir, "customer_feed")
    line_counts, customer_counts = run_concurrently(
        spark,
        lambda: count_lines_per_day(spark, source_dir, RENTALS, CARS, LOCATIONS),
        lambda: count_rows_per_delivery(customer_feed, "file_date"),
    )
    dimensions, rentals = run_concurrently(
        spark,
        lambda: update_dimensions(
            workspace, customer_feed, source_dir, line_counts, run_date
        ),
        lambda: compute_rental_measures(RENTALS.read(spark, source_dir)),
    )
    schema = StructType.fromDDL(f"{KEYS_SCHEMA}, {MEASURES_SCHEMA}, file_date date")
    fact_table = workspace.table("rental_fact", partition_by=["file_date"])
    fact_table.create(schema)
    backlog = fact_table.backlog(
        _count_inputs_per_day(line_counts, customer_counts),
        lambda day: run_date in (None, day),
    )
    if backlog.due:
        facts = dimensions.with_keys(
            rentals.filter(is_in_dates("file_date", backlog.due))
        )
        fact_table.overwrite_partitions(facts.select(*schema.names), *backlog.runs())
    return dimensions.with_natural_ids(fact_table.read()).select(
        "record_id",
        "rental_id",
        "customer_id",
        "car_id",
        "pickup_location_id",
        "dropoff_location_id",
        *StructType.fromDDL(MEASURES_SCHEMA).names,
    )


def rental_prices_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rental count and average amount per pickup location and car make.

    Covers rentals with a positive quantity and either a car newer than 2020 or an amount over 200.
    """
    avg_amount = F.avg(F.col("amount").cast("double"))
    return (
        RENTALS.only("car", "rental_location", "amount", "quantity")
        .read(spark, data_dir)
        .filter("quantity > 0 AND (car.year > 2020 OR amount > 200)")
        .groupBy("rental_location.pickup_location", "car.make")
        .agg(F.count("*").alias("rentals"), avg_amount.alias("avg_amount"))
    )
