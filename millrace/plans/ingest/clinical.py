"""Ingestion of clinical JSON files whose schema gains fields over time."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import is_in_dates
from millrace.sources.feeds import Feed
from millrace.sources.fields import DATE, INT, TEXT
from millrace.sources.landing import read_files
from millrace.warehouse.snapshots import Run
from millrace.warehouse.statements import alter
from millrace.warehouse.versioned import VersionedTable
from millrace.workspace import Workspace

CLINICAL = Feed(
    "clinical",
    "json",
    {
        "patient_id": TEXT,
        "hospital_id": TEXT,
        "diagnosis_code": TEXT,
        "disease": TEXT,
        "diagnosis_date": DATE,
        "treatment": TEXT,
        "doctor": TEXT,
    },
)
ADDED_FIELDS = {"ward": TEXT, "stay_days": INT}
EVOLVED_CLINICAL = replace(CLINICAL, layout={**CLINICAL.layout, **ADDED_FIELDS})


def load_oncology_files(
    patients: VersionedTable,
    files: Sequence[str],
    run: Run | None = None,
    feed: Feed = CLINICAL,
) -> None:
    """Append the cancer diagnoses in newly arrived files to the patient table."""
    records = read_files(patients.spark, files, feed)
    patients.append(records.filter(F.col("disease").rlike(r"(?i)cancer\z")), run)


def oncology_records_load(workspace: Workspace, feed: Feed = CLINICAL) -> DataFrame:
    """Load records whose disease ends in 'cancer' (case-insensitive) from the clinical inbox.

    Each file is loaded once and then archived. Returns the patient table.
    """
    patients = workspace.table("oncology_patients")
    patients.create(feed.schema)
    workspace.landing(feed.name).load_arrivals(
        partial(load_oncology_files, patients, feed=feed)
    )
    return patients.read()


def schema_evolution_load(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Append daily clinical files to one table with schema evolution, then migrate its columns.

    A column is added on the first day that has values for it, and consecutive days with the same
    fields are appended in one batch. The migration renames doctor to physician, widens stay_days,
    drops treatment and adds discharge_date; it runs once, and later days are loaded with the
    migrated schema. Returns the table.
    """
    table = (workspace or Workspace.fresh(spark)).table("clinical_records")
    daily_counts = _count_values_per_day(spark, data_dir)
    records = EVOLVED_CLINICAL.read(spark, data_dir)
    table.create(records.drop("file_date", *ADDED_FIELDS).schema)
    migration = Run("migration")
    renamed_columns = {"doctor": "physician"}
    dropped_columns = ["treatment"]
    if table.has_run(migration):
        records = records.withColumnsRenamed(renamed_columns).drop(*dropped_columns)

    backlog = table.backlog(
        {day: counts.records for day, counts in daily_counts.items()}
    )
    if backlog.has_grown:
        records = records.join(table.read(), "record_id", "left_anti")

    def get_missing_fields(day: date) -> list[str]:
        return [name for name in ADDED_FIELDS if not daily_counts[day][name]]

    for missing_fields, day_group in groupby(backlog.due, get_missing_fields):
        days = list(day_group)
        batch_df = records.filter(is_in_dates("file_date", days)).drop(
            "file_date", *missing_fields
        )
        table.append(batch_df, *backlog.runs(days))

    added_columns = {"ward": "string", "stay_days": "int", "discharge_date": "date"}
    alter(
        table,
        added_columns,
        renamed_columns,
        {"stay_days": "bigint"},
        dropped_columns,
        migration,
    )
    migrated = table.read()
    return migrated.select(*migrated.drop(*added_columns).columns, *added_columns)


def _count_values_per_day(spark: SparkSession, data_dir: str) -> dict[date, Row]:
    """Count the rows (``records``) and the non-null values of each added field, per file date."""
    added_fields_df = EVOLVED_CLINICAL.only(*ADDED_FIELDS).read(spark, data_dir)
    count_exprs = [
        F.count("*").alias("records"),
        *(F.count(name).alias(name) for name in ADDED_FIELDS),
    ]
    return {
        row.file_date: row
        for row in added_fields_df.groupBy("file_date").agg(*count_exprs).collect()
    }
