"""Medallion layers for patient data: bronze (raw), silver (typed, enriched), gold (aggregated)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import BatchFolder
from millrace.functions.nulls import all_not_null
from millrace.session import run_concurrently
from millrace.sources.feeds import Feed
from millrace.sources.fields import DATE, TEXT
from millrace.sources.tables import stream_table
from millrace.streaming.runner import ResultFn, Streams
from millrace.workspace import Workspace

DIAGNOSES = Feed(
    "diagnosis_map", "csv", {"diagnosis_code": TEXT, "diagnosis_description": TEXT}
)

PATIENT_COLUMNS = [
    "patient_id",
    "name",
    "age",
    "gender",
    "address",
    "contact_number",
    "admission_date",
]

# For each gold table: (group-by column, distinct-count column).
GOLD_DIMENSIONS = {
    "diagnosis": ("diagnosis_description", "gender"),
    "gender": ("gender", "diagnosis_description"),
}


def with_admission_date(admissions: DataFrame) -> DataFrame:
    """Parse ``admission_date``; values that aren't valid yyyy-MM-dd dates become null."""
    return admissions.withColumn(
        "admission_date", F.expr(DATE.from_text("admission_date"))
    )


def with_diagnosis_description(
    admissions: DataFrame, diagnosis_lookup: DataFrame
) -> DataFrame:
    """Left join admissions to diagnosis descriptions: one row per match, or null if unmatched."""
    joined = with_admission_date(admissions).join(
        diagnosis_lookup, "diagnosis_code", "left"
    )
    return joined.select(*PATIENT_COLUMNS, "diagnosis_description")


def refresh_silver(
    workspace: Workspace, arriving: DataFrame, diagnosis_lookup: DataFrame
) -> DataFrame:
    """Append incoming rows to bronze, then new bronze rows to silver. Returns the silver table."""
    streams = Streams.catching_up(workspace)
    bronze_diagnoses = workspace.table("bronze_diagnoses")
    streams.append("bronze_patients", arriving)
    bronze_diagnoses.overwrite(diagnosis_lookup.select(*DIAGNOSES.layout))
    streams.wait()

    bronze = streams.follow("bronze_patients", arriving.schema)
    read_silver = streams.append(
        "silver_patients", with_diagnosis_description(bronze, bronze_diagnoses.read())
    )
    streams.wait()
    return read_silver()


def patient_silver_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Stream new patient files into bronze, then into silver with diagnosis descriptions added.

    No rows are dropped; a code with two descriptions produces two rows. Returns the silver table.
    """
    admissions_stream = stream_table(spark, data_dir, "patient_admissions")
    diagnosis_lookup = DIAGNOSES.read(spark, data_dir)
    return refresh_silver(
        workspace or Workspace.fresh(spark), admissions_stream, diagnosis_lookup
    )


def patient_gold_statistics(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Refresh all layers, aggregating patient counts and ages by diagnosis and by gender in gold.

    Returns the union of both gold tables. ``distinct_other`` counts the distinct genders per
    diagnosis, or the distinct diagnoses per gender.
    """
    workspace = workspace or Workspace.fresh(spark)
    silver = patient_silver_stream(spark, data_dir, workspace)

    def refresh_gold(dimension: str) -> DataFrame:
        group_column, distinct_column = GOLD_DIMENSIONS[dimension]
        statistics = silver.groupBy(F.col(group_column).alias("group_value")).agg(
            F.count("patient_id").alias("patient_count"),
            F.avg("age").alias("avg_age"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.count_distinct(distinct_column).alias("distinct_other"),
        )
        gold = workspace.table(f"gold_patients_by_{dimension}")
        gold.overwrite(statistics)
        return gold.read().select(F.lit(dimension).alias("dimension"), "*")

    by_diagnosis, by_gender = run_concurrently(
        spark, *(partial(refresh_gold, d) for d in GOLD_DIMENSIONS)
    )
    return by_diagnosis.union(by_gender)


def start_patient_expectations(arriving: DataFrame, streams: Streams) -> ResultFn:
    """Start a stream that drops incomplete patient rows and records row counts per file date."""
    cleaned = BatchFolder(
        arriving.sparkSession, streams.workspace.output("cleaned_patients")
    )
    metrics = BatchFolder(
        arriving.sparkSession, streams.workspace.output("patient_expectations")
    )
    is_complete = all_not_null(*PATIENT_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned.add(batch_df.filter(is_complete), batch_id)
        counts = batch_df.groupBy("file_date").agg(
            F.count("*").alias("rows_in"), F.count_if(is_complete).alias("rows_kept")
        )
        metrics.add(counts, batch_id)

    def aggregate_metrics() -> DataFrame:
        counts = metrics.read("file_date date, rows_in bigint, rows_kept bigint")
        return counts.groupBy("file_date").agg(
            F.sum("rows_in").alias("rows_in"),
            F.sum("rows_kept").alias("rows_kept"),
            F.sum(F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"),
        )

    streams.for_each_batch(
        "patient_expectations", with_admission_date(arriving), process_batch
    )
    return aggregate_metrics


def patient_expectations_drop(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Drop incoming rows that have a null patient column or an invalid admission date.

    Writes valid rows to a cleaned table. Returns received, kept and dropped counts per file date.
    """
    streams = Streams.catching_up(workspace or Workspace.fresh(spark))
    admissions_stream = stream_table(spark, data_dir, "patient_admissions")
    return streams.run(start_patient_expectations, admissions_stream)
