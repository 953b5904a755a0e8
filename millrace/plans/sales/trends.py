"""Running and rolling aggregates over orders. Amounts are prices rounded to cents."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.nulls import all_not_null
from millrace.functions.numbers import (
    MONEY_TYPE,
    cents,
    from_cents,
    is_finite,
    to_money,
    money_sum,
)
from millrace.operators.skew import HotKeys
from millrace.operators.timelines import with_timeline_metrics
from millrace.operators.windows import (
    TILE_COLUMN,
    range_bucket_start,
    with_window_sums,
    with_row_number,
    with_range_sum,
    with_running_sums,
)
from millrace.session import materialize, run_concurrently
from millrace.sources.tables import read_table

WEEK_DAYS_BEFORE = 6
TOTAL = "decimal(28,2)"


def _read_priced_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read orders whose price and given columns are non-null, with the price in ``cents``."""
    orders = read_table(spark, data_dir, "orders")
    valid_orders = orders.filter(all_not_null("o_totalprice", *columns))
    return valid_orders.select(*columns, cents("o_totalprice").alias("cents"))


def customer_order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window metrics for each order, partitioned by customer.

    Metrics include the running sum, min and max, the trailing seven-day sum, the previous and next
    amounts, and the sum of the customer's other orders. Orders on the same date share their running
    aggregates; previous and next are ordered by date, then order key. Orders with a null customer,
    date or price are excluded.
    """
    orders = _read_priced_orders(
        spark, data_dir, "o_orderkey", "o_custkey", "o_orderdate"
    )
    metrics = with_timeline_metrics(
        orders,
        "o_custkey",
        "o_orderdate",
        "o_orderkey",
        "cents",
        timedelta(WEEK_DAYS_BEFORE),
    )
    amounts = {
        "amount": F.col("cents"),
        "running_sum": F.col("running_sum"),
        "running_min": F.col("running_min"),
        "running_max": F.col("running_max"),
        "week_sum": F.col("trailing_sum"),
        "previous_amount": F.col("previous"),
        "next_amount": F.col("next"),
        "neighbour_sum": F.col("cents")
        + F.zeroifnull("previous")
        + F.zeroifnull("next"),
        "others_sum": F.col("group_sum") - F.col("cents"),
    }
    money_columns = (from_cents(value).alias(name) for name, value in amounts.items())
    return metrics.select("o_orderkey", "o_custkey", *money_columns)


def global_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by descending amount, with a running sum and a range sum.

    The running sum covers all amounts at or above the order's amount. The range sum covers those
    from 100 below it to 200 above it. Both are computed once per distinct amount, so orders only
    need row numbers within each amount. The running aggregates reuse the range sum's buckets: they
    accumulate buckets down to and including the current one, then subtract its lower amounts.
    """
    orders = _read_priced_orders(spark, data_dir, "o_orderkey")
    amount_counts = materialize(orders.groupBy("cents").count())
    subtotal = F.col("cents") * F.col("count")
    bounds = {"below": 100_00, "above": 200_00}
    buckets = amount_counts.groupBy(
        range_bucket_start(F.col("cents"), **bounds).alias(TILE_COLUMN)
    ).agg(F.sum(subtotal).alias("tile_sum"), F.sum("count").alias("tile_orders"))
    running_sum_exprs = {
        "sum_through": F.col("tile_sum").cast("decimal(19,0)"),
        "orders_through": F.col("tile_orders"),
    }
    running_sums, hot_keys = run_concurrently(
        spark,
        lambda: with_running_sums(
            materialize(buckets), [], [-F.col(TILE_COLUMN)], running_sum_exprs
        ),
        lambda: HotKeys.counted(amount_counts, ["cents"], unique=True),
    )
    lower_sum_exprs = {"lower_sum": subtotal, "lower_orders": F.col("count")}
    range_sums = with_range_sum(
        amount_counts, "cents", subtotal, **bounds, lower_in_tile=lower_sum_exprs
    )
    sums = range_sums.join(running_sums, TILE_COLUMN).select(
        "cents",
        (F.col("orders_through") - F.col("lower_orders") - F.col("count")).alias(
            "orders_above"
        ),
        (F.col("sum_through") - F.col("lower_sum")).alias("running_sum"),
        "range_sum",
    )
    row_number = F.row_number().over(Window.partitionBy("cents").orderBy("o_orderkey"))
    ranked = (
        orders.filter(~hot_keys.is_hot())
        .withColumn("place_in_tie", row_number)
        .join(sums, "cents")
    )
    if hot_keys.pieces:
        # Safe to broadcast: there are at most two hot keys per shuffle partition.
        hot_orders = with_row_number(
            orders.filter(hot_keys.is_hot()), ["o_orderkey"], "place_in_tie", ["cents"]
        )
        ranked = ranked.union(
            hot_orders.join(F.broadcast(sums.filter(hot_keys.is_hot())), "cents")
        )
    return ranked.select(
        "o_orderkey",
        from_cents(F.col("cents")).alias("amount"),
        (F.col("orders_above") + F.col("place_in_tie")).alias("position"),
        *(
            from_cents(F.col(name), TOTAL).alias(name)
            for name in ("running_sum", "range_sum")
        ),
    )


def order_sequence_frames(
    spark: SparkSession, data_dir: str, *, before: int | None = 2, after: int | None = 1
) -> DataFrame:
    """Sum order amounts over row-based window frames, ordered globally by date and order key.

    The frames cover the current row plus: the previous row, the next row, ``before`` preceding and
    ``after`` following rows (None for unbounded), all preceding rows, and all following rows.
    Orders without a date or a finite price are excluded.
    """
    is_valid = is_finite("o_totalprice") & F.col("o_orderdate").isNotNull()
    orders = read_table(spark, data_dir, "orders").filter(is_valid)
    amounts = orders.select(
        "o_orderdate", "o_orderkey", to_money("o_totalprice").alias("amount")
    )
    frames = {
        "previous_sum": (1, 0),
        "next_sum": (0, 1),
        "moving_sum": (before, after),
        "sum_so_far": (None, 0),
        "remaining_sum": (0, None),
    }
    sums = with_window_sums(
        amounts, [], ["o_orderdate", "o_orderkey"], F.col("amount"), frames
    )
    return sums.select(
        "o_orderkey", "amount", *(F.col(name).cast(TOTAL) for name in frames)
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales with the day-over-day change, running average and trailing seven-day sum.

    Days without orders are skipped. The windows process one row per day regardless of order volume.
    """
    daily_sales = (
        read_table(spark, data_dir, "orders")
        .filter(all_not_null("o_orderdate", "o_totalprice"))
        .groupBy(F.to_date("o_orderdate").alias("sales_date"))
        .agg(money_sum("o_totalprice").alias("sales_amount"))
    )
    sales = F.col("sales_amount")
    window = Window.orderBy(F.unix_date("sales_date"))
    previous_sales = F.lag(sales).over(window)
    return daily_sales.withColumns(
        {
            "prev_day_sales": previous_sales,
            "next_day_sales": F.lead(sales).over(window),
            "sales_diff": (sales - F.coalesce(previous_sales, F.lit(0))).cast(
                MONEY_TYPE
            ),
            "rolling_avg": F.sum(sales).over(window).cast("double")
            / F.count("*").over(window),
            "weekly_sum": F.sum(sales)
            .over(window.rangeBetween(-WEEK_DAYS_BEFORE, 0))
            .cast(MONEY_TYPE),
        }
    )
