"""Build training batches from raw documents in four stages, each writing a Parquet table.

The stages filter out documents in unrecognised languages, remove near duplicates, redact
credentials, and pack the remaining documents into batches.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from millrace import Workspace
from millrace.files import FileSystemClient
from millrace.llm.dedup.near_duplicates import drop_near_duplicates
from millrace.llm.language import drop_rejected, fit_language_model
from millrace.llm.secrets.scanning import fit_secret_model, redact_secrets
from millrace.llm.tokens.packing import pack_in_buckets, with_token_counts
from millrace.llm.tokens.pieces import read_model
from millrace.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop the documents it rejects.

    Null texts and texts without letters are dropped. A missing label or id does not affect a row's
    result, and duplicate rows get the same result. If there are no labels to train on, every text
    containing a letter is kept.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Near duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Duplicate
    rows are reduced to one. Null texts, empty texts and rows without an id are all kept.
    """
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs, fit_secret_model(docs), length_column="n_chars")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into batches. A null or empty text yields only its end token."""
    return pack_in_buckets(with_token_counts(docs, read_model()))


# No stage truncates text, empty input gives empty output, and all but the last keep every column.
STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_credentials),
    ("packing", pack_batches),
]


def run(
    spark: SparkSession, sf_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the stages on the ``documents`` table and return the final stage's output.

    Each stage's output is committed atomically. A rerun in the same workspace resumes after the
    last completed stage.
    """
    workspace = workspace or Workspace.fresh(spark)
    fs = FileSystemClient(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not fs.exists(workspace.output(name)):
            staging_path = workspace.path("stage", f"{name}-{uuid.uuid4().hex}")
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.move(staging_path, workspace.output(name))
        docs = spark.read.parquet(workspace.output(name))
    return docs
