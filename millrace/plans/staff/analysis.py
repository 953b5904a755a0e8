"""Salary and reporting hierarchy queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import first_matching_label
from millrace.operators.chunks import descending_sort_keys
from millrace.operators.hierarchy import find_descendants
from millrace.operators.windows import with_row_number, with_ranks
from millrace.sources.tables import read_table

DEFAULT_SEARCH = """
    (salary BETWEEN 30000 AND 90000 OR hiring_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31')
    AND (dept_id IN ('D10', 'D11', 'D12') OR dept_id IS NULL)
    AND designation <> 'Director'
    AND (emp_name LIKE 'S%' OR emp_name LIKE '%l' OR length(emp_name) = 5)
"""


def department_pay_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary row number, rank and dense rank per department, with its total and average.

    Null salaries tie for last place. Employees with a null department form a separate group.
    """
    employees = read_table(spark, data_dir, "employees").select(
        "emp_id", "dept_id", "salary"
    )
    salary = F.col("salary")
    totals = {"payroll": salary, "salaries": salary.isNotNull().cast("int")}
    return with_ranks(
        employees, ["dept_id"], descending_sort_keys(salary), ["emp_id"], totals
    ).select(
        *employees.columns,
        F.col("row_number").alias("row_num"),
        F.col("rank").alias("pay_rank"),
        F.col("dense_rank").alias("dense_pay_rank"),
        (F.col("dense_rank") <= 2).alias("in_top_two"),
        F.when(F.col("salaries") > 0, F.col("payroll")).alias("dept_total"),
        F.try_divide("payroll", "salaries").alias("dept_avg"),
    )


def employee_search(
    spark: SparkSession, data_dir: str, *, condition: str = DEFAULT_SEARCH
) -> DataFrame:
    """Filter employees by a SQL condition and number them by salary (descending), name and id.

    The row numbers provide a stable order for pagination, regardless of how many employees match.
    """
    columns = ["emp_name", "dept_id", "salary", "hiring_date"]
    matches = (
        read_table(spark, data_dir, "employees")
        .filter(condition)
        .select("emp_id", *columns)
    )
    ranked = with_row_number(
        matches, [*descending_sort_keys(F.col("salary")), "emp_name", "emp_id"]
    )
    return ranked.select("emp_id", "position", *columns)


def org_chart_levels(
    spark: SparkSession, data_dir: str, *, designation: str = "CTO"
) -> DataFrame:
    """Return the full hierarchy under each employee with ``designation``, with 1-based levels.

    An employee under multiple roots appears once per root. Cycles do not produce duplicates.
    """
    employees = read_table(spark, data_dir, "employees")
    descendants = find_descendants(
        employees, "emp_id", "manager_id", F.col("designation") == designation
    )
    return descendants.join(employees, "emp_id").select(
        "root_id",
        "emp_id",
        "emp_name",
        "manager_id",
        "designation",
        (F.col("depth") + 1).alias("lvl"),
    )


def employee_node_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's hierarchy node type, direct report count and manager name.

    Employees with no direct reports are 'LEAF', whether or not they have a manager. Those with
    reports are 'ROOT' if they have no manager and 'INNER' otherwise.
    """
    employees = read_table(spark, data_dir, "employees")
    report_counts = employees.groupBy(F.col("manager_id").alias("emp_id")).count()
    managers = employees.selectExpr("emp_id AS manager_id", "emp_name AS manager_name")
    node_types = {"LEAF": F.col("count").isNull(), "ROOT": F.col("manager_id").isNull()}
    return (
        employees.join(report_counts, "emp_id", "left")
        .join(managers, "manager_id", "left")
        .select(
            "emp_id",
            first_matching_label(node_types, "INNER").alias("node_type"),
            F.zeroifnull("count").alias("direct_reports"),
            "manager_name",
        )
    )
