"""Supplier, part and revenue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    MONEY_TYPE,
    decimal_sum,
    first_matching_label,
    to_money,
    money_sum,
    sum_or_zero,
)
from millrace.functions.sql_text import quote_name
from millrace.operators.dedup import last_per_key
from millrace.operators.joins import salted_join
from millrace.operators.ranking import top_n_rows
from millrace.operators.subqueries import compare_all
from millrace.sinks.exports import export, read_export
from millrace.sources.tables import read_table, read_tables
from millrace.warehouse.catalog import Database
from millrace.workspace import Workspace


def top_suppliers_in_category(
    spark: SparkSession, data_dir: str, *, category: str = "PROMO", count: int = 10
) -> DataFrame:
    """Rank suppliers by the number of distinct parts sold in a category.

    ``category`` is matched against the part type. Returns the top ``count`` suppliers, with ties
    broken by the lowest supplier key.
    """
    lineitem, part, supplier = read_tables(
        spark, data_dir, "lineitem", "part", "supplier"
    )
    parts = part.filter(F.col("p_type") == category).selectExpr(
        "p_partkey AS l_partkey"
    )
    counts = (
        salted_join(
            lineitem.select("l_partkey", "l_suppkey"), parts, ["l_partkey"], "left_semi"
        )
        .groupBy(F.col("l_suppkey").alias("s_suppkey"))
        .agg(F.count_distinct("l_partkey").alias("product_count"))
    )
    supplier_stats = supplier.select("s_suppkey", "s_name").join(counts, "s_suppkey")
    top_suppliers = top_n_rows(
        supplier_stats, [F.desc("product_count"), F.asc("s_suppkey")], count
    )
    return top_suppliers.select("position", *supplier_stats.columns)


def spend_on_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers of the highest-revenue supplier and the amount each spent with it.

    Only suppliers present in the supplier table are considered. Revenue ties are broken by the
    lowest supplier key.
    """
    lineitem, orders, customer, supplier = read_tables(
        spark, data_dir, "lineitem", "orders", "customer", "supplier"
    )
    lines = lineitem.filter("l_extendedprice IS NOT NULL")
    revenues = lines.groupBy(F.col("l_suppkey").alias("s_suppkey")).agg(
        money_sum("l_extendedprice").alias("revenue")
    )
    ranked = revenues.join(supplier, "s_suppkey").orderBy(
        F.desc("revenue"), "s_suppkey"
    )

    # Use the top supplier's key as a literal to enable predicate pushdown into the lineitem scan.
    supplier_key, supplier_name = ranked.select("s_suppkey", "s_name").first() or (
        None,
        None,
    )
    customer_spend = (
        lines.filter(F.col("l_suppkey") == F.lit(supplier_key))
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(money_sum("l_extendedprice").alias("amount"))
        .join(orders, "o_orderkey")
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(decimal_sum("amount").alias("amount_spent"))
    )
    return customer.join(customer_spend, "c_custkey").select(
        "c_custkey",
        "c_name",
        F.lit(supplier_key).cast("bigint").alias("s_suppkey"),
        F.lit(supplier_name).cast("string").alias("s_name"),
        "amount_spent",
    )


def define_revenue_lookup(
    database: Database, lineitem: DataFrame, function: str
) -> DataFrame:
    """Store revenue per supplier and register ``function(key)`` as a temporary SQL lookup UDF."""
    totals = lineitem.groupBy("l_suppkey").agg(
        money_sum("l_extendedprice").alias("revenue")
    )
    revenues = database.replace("seller_revenues", totals)
    database.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {quote_name(function)}(seller_key BIGINT)
        RETURNS {MONEY_TYPE}
        RETURN SELECT max(r.revenue) FROM {database.qualified("seller_revenues")} r
               WHERE r.l_suppkey = seller_key
    """)
    return revenues


def supplier_revenue_lookup(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    function: str = "seller_revenue",
) -> DataFrame:
    """Register a SQL UDF that looks up a supplier's revenue, and apply it to every supplier key.

    A null key never matches the equality predicate, so its revenue is null.
    """
    workspace = workspace or Workspace.fresh(spark)
    lineitem = read_table(spark, data_dir, "lineitem")
    revenues = define_revenue_lookup(workspace.database, lineitem, function)
    return revenues.selectExpr(
        "l_suppkey", f"{quote_name(function)}(l_suppkey) AS total_revenue"
    )


def part_price_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag parts priced above average, and parts cheaper than all in the highest-value order.

    Null prices follow three-valued logic, as in SQL's ``< ALL``.
    """
    part, lineitem, orders = read_tables(spark, data_dir, "part", "lineitem", "orders")
    prices = part.select("p_partkey", to_money("p_retailprice").alias("price"))
    ranked = orders.filter("o_totalprice IS NOT NULL").orderBy(
        F.desc("o_totalprice"), "o_orderkey"
    )
    (top_order_key,) = ranked.select("o_orderkey").first() or (None,)
    top_order_parts = (
        lineitem.filter(F.col("l_orderkey") == F.lit(top_order_key))
        .select("l_partkey")
        .distinct()
    )
    top_order_prices = prices.join(
        top_order_parts, F.col("p_partkey") == F.col("l_partkey"), "left_semi"
    )

    # Multiply by the count instead of dividing by it to avoid rounding errors in the comparison.
    price_stats = prices.selectExpr(
        "struct(count(price) AS count, sum(price) AS sum)"
    ).scalar()
    return prices.withColumns(
        {
            "above_average": F.col("price") * price_stats["count"] > price_stats["sum"],
            "cheaper_than_all": compare_all(
                F.col("price"), "<", top_order_prices.select("price")
            ),
        }
    )


def yearly_status_sales(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the annual sales report, with a row for each shipping year and line status.

    Each row contains the total and average line amount and the exact count of distinct orders.
    The output is sorted by year, then by total sales descending.
    """
    workspace = workspace or Workspace.fresh(spark)
    keys = [
        F.year("l_shipdate").alias("sales_year"),
        F.col("l_linestatus").alias("status"),
    ]
    report = (
        read_table(spark, data_dir, "lineitem")
        .groupBy(*keys)
        .agg(
            F.sum("l_extendedprice").alias("total_sales"),
            F.count_distinct("l_orderkey").alias("total_orders"),
            F.avg("l_extendedprice").alias("average_sales"),
        )
    )
    output_dir = workspace.output("yearly_status_sales")
    export(report.orderBy("sales_year", F.desc("total_sales")), output_dir)
    return read_export(spark, output_dir, report.schema)


def revenue_rollup(
    spark: SparkSession, data_dir: str, *, level: int | None = None
) -> DataFrame:
    """Roll up line count and revenue by year and supplier (level 2), by year (1) and overall (0).

    The ``level`` column distinguishes subtotals from groups with a null year or supplier. Returns
    all levels unless one is specified.
    """
    keys = ["sales_year", "l_suppkey"]
    lines = read_table(spark, data_dir, "lineitem").withColumn(
        "sales_year", F.year("l_shipdate")
    )
    base_totals = lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"), money_sum("l_extendedprice").alias("revenue")
    )
    agg_exprs = [
        sum_or_zero("line_count").alias("line_count"),
        decimal_sum("revenue").alias("revenue"),
    ]

    # Pre-aggregating avoids expanding every line into three rows. The grand total is computed
    # separately because ROLLUP omits it for empty input; it reuses the pre-aggregation's shuffle.
    level_expr = (2 - F.grouping("l_suppkey")).alias("level")
    by_year = base_totals.groupingSets([keys, ["sales_year"]], *keys).agg(
        level_expr, *agg_exprs
    )
    grand_total = base_totals.agg(F.lit(0).alias("level"), *agg_exprs)
    rollup = by_year.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *base_totals.columns
    )
    return rollup if level is None else rollup.filter(F.col("level") == level)


def order_lines_seller_export(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Export order lines enriched with ship year and month, price category and supplier details.

    Deduplicates lines by keeping the latest shipped, then drops those with no matching supplier.
    Writes a Parquet dataset, which it returns, and CSV files partitioned by year.
    """
    workspace = workspace or Workspace.fresh(spark)
    lineitem, supplier = read_tables(spark, data_dir, "lineitem", "supplier")
    keys = ["l_orderkey", "l_linenumber"]
    sort_columns = ["l_shipdate", "l_extendedprice", "l_quantity", "l_suppkey"]
    deduplicated = last_per_key(
        lineitem.select(*keys, *sort_columns), keys, sort_columns
    )
    unit_price = F.try_divide("l_extendedprice", "l_quantity")
    price_category = first_matching_label(
        {"High": unit_price >= 100, "Medium": unit_price >= 50}, "Low"
    )
    enriched = deduplicated.join(
        supplier, F.col("l_suppkey") == F.col("s_suppkey")
    ).select(
        *keys,
        "l_suppkey",
        "l_extendedprice",
        F.year("l_shipdate").alias("ship_year"),
        F.month("l_shipdate").alias("ship_month"),
        price_category.alias("price_category"),
        "s_name",
        "s_nationkey",
    )
    export(enriched, workspace.output("order_lines_parquet"))
    exported = read_export(
        spark, workspace.output("order_lines_parquet"), enriched.schema
    )
    export(
        exported,
        workspace.output("order_lines_csv"),
        "csv",
        ["ship_year"],
        rebalance=False,
    )
    return exported
