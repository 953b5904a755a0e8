"""Data quality rules, with functions to count and list the rows that violate them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import sum_or_zero
from millrace.operators.joins import salted_join


@dataclass(frozen=True, eq=False)
class Check:
    """A CHECK constraint, violated where ``condition`` is false. As in SQL, null passes."""

    condition: Column

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        return df.filter(~self.condition)


@dataclass(frozen=True)
class Unique:
    """A UNIQUE constraint, violated by every row with a duplicated value.

    Nulls pass unless the column is a ``primary`` key.
    """

    column: str
    primary: bool = False

    def bad_values(self, counts: DataFrame) -> DataFrame:
        """Filter per-value ``count`` rows to the values that violate the rule."""
        is_null = F.col(self.column).isNull()
        return counts.filter(
            F.when(is_null, self.primary).otherwise(F.col("count") > 1)
        )

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        duplicates = _find_key_violations(df, self)
        return (
            duplicates.union(df.filter(F.col(self.column).isNull()))
            if self.primary
            else duplicates
        )


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """A FOREIGN KEY constraint: non-null values must be in ``parent``, a one-column DataFrame."""

    column: str
    parent: DataFrame

    def bad_values(self, counts: DataFrame) -> DataFrame:
        """Filter per-value ``count`` rows to the values that violate the rule."""
        parent_keys = self.parent.toDF(self.column)
        return counts.dropna(subset=[self.column]).join(
            parent_keys, self.column, "left_anti"
        )

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        return _find_key_violations(df, self)


Rules = Mapping[str, Check | Unique | ForeignKey]


def check_not_null(column: str) -> Check:
    """Build a check that the column is not null. Empty strings pass."""
    return Check(F.col(column).isNotNull())


def check_non_negative(column: str) -> Check:
    """Build a check that the column is not negative."""
    return Check(F.col(column) >= 0)


def count_violations(df: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Return ``rule``, ``row_count`` and ``bad_rows`` for each rule within each ``by`` group.

    All row-level checks share one scan. Key constraints run on per-value counts rather than rows.
    """
    rule_metrics = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count("*").alias("row_count"),
            F.count_if(
                ~rule.condition if isinstance(rule, Check) else F.lit(False)
            ).alias("count"),
        )
        for name, rule in rules.items()
    ]
    metrics_df = df.groupBy(*by).agg(F.array(*rule_metrics).alias("tallies"))
    partial_counts = metrics_df.select(*by, F.inline("tallies"))
    for name, rule in rules.items():
        if not isinstance(rule, Check):
            invalid_keys = rule.bad_values(df.groupBy(*by, rule.column).count())
            violation_counts = invalid_keys.select(
                *by, F.lit(name).alias("rule"), "count"
            )
            partial_counts = partial_counts.unionByName(
                violation_counts, allowMissingColumns=True
            )
    return partial_counts.groupBy(*by, "rule").agg(
        sum_or_zero("row_count").alias("row_count"),
        sum_or_zero("count").alias("bad_rows"),
    )


def find_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return each invalid row once for every ``rule`` that it violates."""
    violations = (
        rule.offenders(df).withColumn("rule", F.lit(name))
        for name, rule in rules.items()
    )
    return reduce(DataFrame.unionByName, violations)


def _find_key_violations(df: DataFrame, rule: Unique | ForeignKey) -> DataFrame:
    invalid_keys = rule.bad_values(df.groupBy(rule.column).count()).select(rule.column)
    return salted_join(df, invalid_keys, [rule.column], "left_semi").select(*df.columns)
