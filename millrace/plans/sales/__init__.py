"""Sales analytics and table maintenance for customers, orders and order lines.

Suppliers sell parts to customers in many countries. Amounts that are compared or ranked are rounded
to cents first, so that ties are exact.
"""

from millrace.plans.sales.loads import country_partitions_load, order_table_load
from millrace.plans.sales.products import (
    order_lines_seller_export,
    part_price_comparisons,
    revenue_rollup,
    spend_on_best_seller,
    supplier_revenue_lookup,
    top_suppliers_in_category,
    yearly_status_sales,
)
from millrace.plans.sales.trends import (
    customer_order_windows,
    daily_revenue_trend,
    global_running_total,
    order_sequence_frames,
)

__all__ = [
    "country_partitions_load",
    "customer_order_windows",
    "daily_revenue_trend",
    "global_running_total",
    "order_lines_seller_export",
    "order_sequence_frames",
    "order_table_load",
    "part_price_comparisons",
    "revenue_rollup",
    "spend_on_best_seller",
    "supplier_revenue_lookup",
    "top_suppliers_in_category",
    "yearly_status_sales",
]
