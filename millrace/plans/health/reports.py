"""Hospital admission reports. Readmitted patients are counted once per admission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.numbers import first_matching_label
from millrace.operators.dedup import last_per_key
from millrace.operators.quality import count_violations, check_not_null
from millrace.operators.ranking import top_n_rows
from millrace.session import create_empty_df
from millrace.sources.tables import read_table
from millrace.warehouse.snapshots import Run
from millrace.workspace import Workspace

# Minimum age of each band. The labels are off by one year, but match what the report has always used.
AGE_BANDS = {"61+": 60, "51-60": 50, "41-50": 40, "30-40": 30}
SENIOR_AGE = 60


def _publish_table(
    df: DataFrame, workspace: Workspace | None, name: str, *keys: str
) -> DataFrame:
    """Create or overwrite the keyed result table, and read it back."""
    table = (workspace or Workspace.fresh(df.sparkSession)).table(name, keys)
    table.overwrite(df)
    return table.read()


def patient_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each admissions column, as a quality check before analysis.

    Returns each column's row count and null count from a single scan. Empty strings aren't null.
    """
    admissions = read_table(spark, data_dir, "patient_admissions")
    counts = count_violations(
        admissions, {name: check_not_null(name) for name in admissions.columns}
    )
    return counts.toDF("column_name", "row_count", "null_count")


def compute_gender_ratios(admissions: DataFrame) -> DataFrame:
    """Count males and females with a patient ID per diagnosis, and add the male-to-female ratio."""
    gender = F.when(F.col("patient_id").isNotNull(), F.col("gender"))
    counts = admissions.groupBy("diagnosis_code").agg(
        F.count_if(gender == "M").alias("males"),
        F.count_if(gender == "F").alias("females"),
    )
    return counts.withColumn("gender_ratio", F.try_divide("males", "females"))


def diagnosis_gender_ratio(workspace: Workspace) -> DataFrame:
    """Publish male and female counts and their ratio per diagnosis, then archive the input files.

    The report covers the Parquet files in the admissions inbox, and is unchanged if there are none.
    """
    schema = StructType.fromDDL(
        "patient_id string, gender string, diagnosis_code string"
    )
    ratios = workspace.table("diagnosis_gender_ratio", ["diagnosis_code"])
    ratios.create(
        compute_gender_ratios(create_empty_df(workspace.spark, schema)).schema
    )

    def publish(files: list[str], run: Run) -> None:
        admissions = workspace.spark.read.schema(schema).parquet(
            *files, recursiveFileLookup=True
        )
        ratios.overwrite(compute_gender_ratios(admissions), run)

    workspace.landing("admissions").load_arrivals(publish)
    return ratios.read()


def diagnosis_top3(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the top three diagnoses by admission count, overwriting the table on each run.

    A null code is ranked like any other. Ties are broken by ascending code, so ranks are unique.
    """
    admissions = read_table(spark, data_dir, "patient_admissions")
    counts = admissions.groupBy("diagnosis_code").agg(F.count("*").alias("admissions"))
    top_diagnoses = top_n_rows(
        counts, [F.desc("admissions"), F.asc_nulls_last("diagnosis_code")], 3, "rank"
    )
    return _publish_table(
        top_diagnoses.select("rank", *counts.columns),
        workspace,
        "diagnosis_top3",
        "rank",
    )


def diagnosis_age_bands(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish admission counts by diagnosis and age band, overwriting the table on each run.

    Counts admissions that have a patient ID, grouped by ``AGE_BANDS``. The band is null if the age
    is null or under 30.
    """
    age_band = first_matching_label(
        {label: F.col("age") >= min_age for label, min_age in AGE_BANDS.items()}
    )
    keys = ["diagnosis_code", "age_category"]
    counts = (
        read_table(spark, data_dir, "patient_admissions")
        .groupBy("diagnosis_code", age_band.alias("age_category"))
        .agg(F.count("patient_id").alias("patient_count"))
        .withColumn(
            "code_age_category", F.concat("diagnosis_code", F.lit("_"), "age_category")
        )
    )
    return _publish_table(counts, workspace, "diagnosis_age_bands", *keys)


def patient_senior_flags(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Flag patients aged 60 or older, in a table with one row per patient.

    Uses the maximum age in the latest file containing the patient. If that age is null, the patient
    isn't flagged, regardless of earlier files.
    """
    admissions = read_table(spark, data_dir, "patient_admissions").filter(
        "patient_id IS NOT NULL"
    )
    ages = admissions.select("patient_id", "file_date", "age")
    flags = last_per_key(ages, ["patient_id"], ["file_date", "age"]).select(
        "patient_id",
        "age",
        first_matching_label({"Y": F.col("age") >= SENIOR_AGE}, "N").alias(
            "senior_citizen_flag"
        ),
    )
    return _publish_table(flags, workspace, "patient_senior_flags", "patient_id")
