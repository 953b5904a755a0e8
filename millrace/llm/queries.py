"""Jobs that run the corpus operators on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.dedup.minhash import CirculantMinHash
from millrace.llm.dedup.near_duplicates import find_near_duplicates
from millrace.llm.language import fit_language_model, identify_language
from millrace.llm.lm.scoring import fit_corpus_model, score_texts
from millrace.llm.search.approximate import approximate_top_k, build_index
from millrace.llm.search.exact import exact_top_k
from millrace.llm.search.vectors import is_finite
from millrace.llm.secrets.scanning import fit_secret_model, scan_secrets
from millrace.llm.tokens.encoding import encode
from millrace.llm.tokens.packing import pack_in_buckets, with_token_counts
from millrace.llm.tokens.pieces import PieceVocabulary, read_model
from millrace.llm.web.extraction import extract_main_text, infer_wrappers
from millrace.llm.web.warc import (
    normalize_archives,
    read_archives,
    with_revisits,
    write_archives,
)
from millrace.sources.tables import read_table
from millrace.workspace import Workspace

__all__ = [
    "approximate_neighbours",
    "archived_pages",
    "document_languages",
    "document_likelihoods",
    "document_secrets",
    "document_tokens",
    "exact_neighbours",
    "near_duplicate_groups",
    "page_texts",
    "training_batches",
]

QUANTIZATION_STEPS = 64


def exact_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the exact top-k neighbours by inner product over quantized embeddings.

    Each component x is quantized to floor(64 * x). Rows whose id is divisible by ``query_every``
    are used as queries and searched against all rows.
    """
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    quantized_vector = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * QUANTIZATION_STEPS)
    )
    quantized_df = embeddings.select("vec_id", quantized_vector.alias("embedding"))
    return exact_top_k(
        quantized_df.filter(F.col("vec_id") % query_every == 0), quantized_df, k
    )


def approximate_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find approximate top-k neighbours by inner product, using an index of learned partitions.

    Rows whose id is divisible by ``query_every`` are used as queries, and all rows are indexed.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return approximate_top_k(queries, build_index(embeddings, k))


def document_tokens(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Tokenize each document with a SentencePiece model and flag whether it round-trips."""
    docs = read_table(spark, data_dir, "documents")
    vocab = PieceVocabulary(read_model(model))
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encode(docs, vocab).select("doc_id", n_tokens, "ids", "round_trip")


def training_batches(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Split documents into sequences and pack them into batches that minimise padding."""
    docs = read_table(spark, data_dir, "documents")
    return pack_in_buckets(with_token_counts(docs, read_model(model)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a wrapper inferred from pages on the same host."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_wrappers(pages))


def document_secrets(
    spark: SparkSession, data_dir: str, *, findings: str | None = None
) -> DataFrame:
    """Scan each document for credentials and return redacted text for those affected.

    ``findings`` is a Parquet table of labelled findings to train on instead of the built-in set.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_secret_model(docs, spark.read.parquet(findings) if findings else None)
    scanned_df = scan_secrets(docs, model)
    return scanned_df.select(
        "doc_id", "n_candidates", "n_secrets", "secrets", "redacted"
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    min_bytes: int = 0
) -> DataFrame:
    """Write pages to indexed WARC files with deduplicated payloads, then read the records back."""
    workspace = workspace or Workspace.fresh(spark)
    pages = read_table(spark, data_dir, "pages")
    catalogue = write_archives(pages, workspace.path("stage", "warc"))
    archives = normalize_archives(
        with_revisits(catalogue, min_bytes), workspace.output("warc")
    )
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents and mark which one to keep in each group."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, CirculantMinHash(shingle_words), percent)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    model = fit_corpus_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a classifier trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
