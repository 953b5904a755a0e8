"""Validation of the input tables' declared constraints, which file storage can't enforce."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.quality import (
    Check,
    ForeignKey,
    Rules,
    Unique,
    count_violations,
    check_not_null,
    find_violations,
)
from millrace.sources.tables import read_tables


def _get_declared_constraints(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, Rules]]:
    employees, bookings, movies, ratings = read_tables(
        spark, data_dir, "employees", "travel_bookings", "movies", "movie_ratings"
    )
    employee_rules = {
        "employee_name_not_null": check_not_null("emp_name"),
        "employee_salary_check": Check(F.col("salary") > 1000),
        "employee_manager_fk": ForeignKey("manager_id", employees.select("emp_id")),
    }
    return [
        (employees, employee_rules),
        (bookings, {"booking_pk": Unique("booking_id", primary=True)}),
        (movies, {"movie_title_unique": Unique("title")}),
        (
            ratings,
            {"rating_movie_fk": ForeignKey("movie_id", movies.select("movie_id"))},
        ),
    ]


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each primary key, unique, not-null, check and foreign key constraint.

    Nulls follow SQL semantics, and every occurrence of a duplicate key counts as a violation.
    """
    counts = (
        count_violations(df, rules)
        for df, rules in _get_declared_constraints(spark, data_dir)
    )
    return reduce(DataFrame.union, counts).toDF(
        "constraint_name", "rows_checked", "violations"
    )


def constraint_offending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row that violates a constraint as JSON, along with the constraint name.

    Lists the rows counted by ``constraint_violations`` so they can be fixed. A row that violates
    two constraints appears twice.
    """
    violations = (
        find_violations(df, rules).select("rule", F.to_json(F.struct(*df.columns)))
        for df, rules in _get_declared_constraints(spark, data_dir)
    )
    return reduce(DataFrame.union, violations).toDF("constraint_name", "offending_row")
