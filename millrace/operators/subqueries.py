"""Quantified comparisons with SQL's three-valued logic.

Spark doesn't parse ``ALL`` or ``ANY``, and evaluates ``NOT IN`` by broadcasting the whole subquery.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each comparison to (operator, aggregate giving the strictest bound, negated comparison).
_COMPARISONS = {
    "<": (operator.lt, F.min, ">="),
    "<=": (operator.le, F.min, ">"),
    ">": (operator.gt, F.max, "<="),
    ">=": (operator.ge, F.max, "<"),
}


def compare_all(value: Column, comparison: str, others: DataFrame) -> Column:
    """Evaluate ``value <comparison> ALL (others)``, where ``others`` has one column.

    The result is false if any comparison is false, otherwise null if any is null, and otherwise
    true. It is true for an empty set.
    """
    compare, bound_agg, _ = _COMPARISONS[comparison]
    other = F.col(others.columns[0])
    summary = others.agg(
        F.struct(
            bound_agg(other).alias("bound"), F.bool_or(other.isNull()).alias("has_null")
        )
    ).scalar()
    unknown_if_null = F.when(~summary["has_null"], True)
    return summary["has_null"].isNull() | (
        compare(value, summary["bound"]) & unknown_if_null
    )


def compare_any(value: Column, comparison: str, others: DataFrame) -> Column:
    """Evaluate ``value <comparison> ANY (others)``. For equality, use a semi join."""
    return ~compare_all(value, _COMPARISONS[comparison][2], others)


def filter_not_in(df: DataFrame, column: str, others: DataFrame) -> DataFrame:
    """Filter by ``column NOT IN (others)``, returning no rows if ``others`` contains a null.

    ``others`` must have one column. It is scanned twice, so materialize it if it is expensive.
    """
    others = others.toDF("_other")
    other = F.col("_other")
    non_null_count, null_count = others.agg(
        F.count(other), F.count_if(other.isNull())
    ).first()
    if null_count:
        return df.limit(0)
    if not non_null_count:
        return df
    non_null_df = df.filter(F.col(column).isNotNull())
    return non_null_df.join(others.distinct(), F.col(column) == other, "left_anti")
