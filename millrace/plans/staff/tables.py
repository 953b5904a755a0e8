"""Load, export and update staff tables."""

from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.text import split_literal, text_to_map
from millrace.sinks.exports import export, read_export
from millrace.sources.feeds import Feed, read_archived_lines
from millrace.sources.fields import TEXT
from millrace.sources.tables import read_table
from millrace.warehouse.snapshots import Run
from millrace.warehouse.statements import delete, insert, update
from millrace.workspace import Workspace

DEPARTMENTS = Feed("departments", "csv", {"dept_id": TEXT, "dept_name": TEXT})

DELIVERY_SCHEMA = "emp_id bigint, emp_name string, dept_id string, salary int"
PAYROLL_SCHEMA = """
    emp_id bigint, emp_name string, age int, hiring_date date, salary decimal(14,2),
    attrition string
"""


def high_earners_export(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    above: int = 50000
) -> DataFrame:
    """Export the employees who earn more than ``above`` as CSV, with their department's name.

    Employees without a matching department are excluded. Returns the exported rows.
    """
    workspace = workspace or Workspace.fresh(spark)

    # Write departments to a table so Spark has a size estimate for choosing the join strategy.
    departments = workspace.table("departments")
    departments.overwrite(DEPARTMENTS.read(spark, data_dir).select(*DEPARTMENTS.layout))
    high_earners = (
        read_table(spark, data_dir, "employees")
        .filter(F.col("salary") > above)
        .join(departments.read(), "dept_id")
        .select("emp_id", "emp_name", "dept_id", "salary", "dept_name")
    )
    output_dir = workspace.output("high_earners")
    export(high_earners, output_dir, "csv")
    return read_export(spark, output_dir, high_earners.schema, "csv")


def employee_catalog_load(
    workspace: Workspace, *, folder: str, well_paid: int = 60000
) -> DataFrame:
    """Replace the employees catalog table with a delivery and append high earners to another table.

    Each file in ``folder`` is one JSON array. Returns the ``well_paid_employees`` table.
    """
    reader = workspace.spark.read.schema(DELIVERY_SCHEMA)
    source_df = reader.json(folder, multiLine=True, mode="FAILFAST")
    employees = workspace.database.replace("employees", source_df)
    high_earners = employees.filter(F.col("salary") >= well_paid)
    return workspace.database.append("well_paid_employees", high_earners)


def attrition_risk_versions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Overwrite a versioned table with at-risk employees, append them again and read both versions.

    Employees are at risk if flagged for attrition with job satisfaction below 3. Also exports a
    copy partitioned by department. Returns each version's distinct rows with their counts.
    """
    workspace = workspace or Workspace.fresh(spark)
    at_risk = (
        read_table(spark, data_dir, "employees")
        .filter("attrition = 'Yes' AND job_satisfaction < 3")
        .select("emp_id", "age", "dept_id", "designation", "salary", "job_satisfaction")
    )
    table = workspace.table("attrition_risk")
    table.overwrite(at_risk)
    overwrite_version = table.snapshot().version
    table.append(at_risk)
    export(
        at_risk,
        workspace.output("attrition_risk_by_department"),
        partition_by=["dept_id"],
    )

    version_dfs = (
        table.read(version).select(F.lit(version).alias("version"), "*")
        for version in (overwrite_version, table.snapshot().version)
    )
    combined = reduce(DataFrame.union, version_dfs)
    return combined.groupBy(*combined.columns).agg(F.count("*").alias("copies"))


def employee_update_delete(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply the payroll revision idempotently: an insert with defaults, two updates and a delete.

    Null hiring dates default to 2021-01-01 and salaries increase by 20%. Employees hired between
    2021-01-01 and 2021-08-10 get a fixed salary and age. Those flagged for attrition who earn less
    than 60000 are deleted. Returns the payroll table.
    """
    payroll = (workspace or Workspace.fresh(spark)).table("payroll", ["emp_id"])
    schema = StructType.fromDDL(PAYROLL_SCHEMA)
    payroll.create(schema)
    employees = read_table(spark, data_dir, "employees").select(*schema.names)
    hiring_date = F.col("hiring_date")

    batches = [
        employees.filter(hiring_date.isNotNull()),
        employees.filter(hiring_date.isNull()).drop("hiring_date"),
    ]
    insert(payroll, batches, {"hiring_date": date(2021, 1, 1)}, Run("revision", 1))
    update(
        payroll, {"salary": F.col("salary") * Decimal("1.2")}, run=Run("revision", 2)
    )
    is_new_hire = hiring_date.between(date(2021, 1, 1), date(2021, 8, 10))
    update(
        payroll,
        {"salary": F.lit(80000), "age": F.lit(25)},
        is_new_hire,
        Run("revision", 3),
    )
    delete(payroll, F.expr("attrition = 'Yes' AND salary < 60000"), Run("revision", 4))
    return payroll.read()


def delimited_collections_load(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load lines like ``id,name,skill:skill,key:value|key:value`` and query the collection columns.

    The ``staff_skills`` table stores skills as an array and details as a map.
    """
    workspace = workspace or Workspace.fresh(spark)
    lines = read_archived_lines(spark, data_dir, "staff_skills").filter(
        "body IS NOT NULL"
    )
    staff_id, name, skills, details = (
        F.nullif(F.get("fields", i), F.lit("")) for i in range(4)
    )
    parsed = lines.withColumn("fields", split_literal(F.col("body"), ",")).select(
        "record_id",
        staff_id.alias("id"),
        name.alias("name"),
        split_literal(skills, ":").alias("skills"),
        text_to_map(details, "|", ":").alias("details"),
    )
    entries = F.sort_array(F.map_entries("details"))
    return workspace.database.replace("staff_skills", parsed).select(
        "record_id",
        "id",
        "name",
        F.get("skills", 0).alias("prime_skill"),
        F.array_size("skills").alias("skill_count"),
        F.array_contains("skills", "HADOOP").alias("knows_hadoop"),
        F.sort_array("skills").alias("sorted_skills"),
        F.col("details")["gender"].alias("gender"),
        entries["key"].alias("detail_keys"),
        entries["value"].alias("detail_values"),
    )
