"""Secret detection: regexes find candidates, and a random forest filters out false positives."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.frames import (
    limit_arrow_batch_size,
    sanitize_text,
    with_struct_fields,
)
from millrace.llm.secrets import candidates
from millrace.llm.secrets.candidates import Candidate, find_candidates, features
from millrace.llm.secrets.forest import Forest
from millrace.llm.secrets.starter import generate_starter_findings
from millrace.llm.words import is_among_most_frequent, count_words
from millrace.session import materialize

REDACTED = "[REDACTED]"
CANDIDATE_BATCH_SIZE = 2048

SCAN_SCHEMA = """
    n_candidates long, n_secrets long, secrets array<struct<start long, end long, score double>>,
    redacted string
"""


@dataclass(frozen=True)
class SecretModel:
    """A random forest classifier and the dictionary used to compute its features."""

    forest: Forest
    dictionary: frozenset[str]

    def scores(self, samples: list[Candidate]) -> list[float]:
        """Return the probability that each candidate is a real credential."""
        scores = []
        for i in range(0, len(samples), CANDIDATE_BATCH_SIZE):
            rows = [
                features(sample, self.dictionary)
                for sample in samples[i : i + CANDIDATE_BATCH_SIZE]
            ]
            scores += self.forest.probabilities(np.array(rows)).tolist()
        return scores


def fit_secret_model(
    docs: DataFrame,
    findings: DataFrame | None = None,
    text_column: str = "text",
    dictionary_words: int = 20_000,
    max_findings: int = 20_000,
) -> SecretModel:
    """Train a model on at most ``max_findings`` labelled findings, by default the starter set.

    ``findings`` has the columns of ``list_candidates`` plus a boolean ``is_secret``. Rows without a
    value or label are dropped, and the rest are deduplicated. The dictionary includes up to
    ``dictionary_words`` of the most frequent alphabetic words, counted over all of ``docs``.
    """
    word_pattern = (
        rf"^\p{{L}}{{{candidates.SHORTEST_WORD},{candidates.LONGEST_WORD}}}\z"
    )
    counts = materialize(
        count_words(docs, text_column).where(F.col("word").rlike(word_pattern))
    )
    top_words = counts.where(is_among_most_frequent(counts, dictionary_words))
    words = [row.word for row in top_words.collect()]
    keywords = (
        candidates.SECRET_WORDS + candidates.HARMLESS_WORDS + candidates.DUMMY_WORDS
    )
    dictionary = frozenset(words + keywords)

    findings = (
        generate_starter_findings(docs.sparkSession, words)
        if findings is None
        else findings
    )
    text_cols = (sanitize_text(name).alias(name) for name in Candidate._fields)
    valid_df = (
        findings.select(*text_cols, "is_secret")
        .where("value != ''")
        .dropna()
        .distinct()
    )
    sample = valid_df.orderBy(F.xxhash64(*valid_df.columns)).take(max_findings)
    labels = np.array([finding.is_secret for finding in sample], bool)
    if labels.all() or not labels.any():
        raise ValueError(
            "the labelled findings need both real credentials and false alarms"
        )
    rows = np.array(
        [features(Candidate(*finding[:-1]), dictionary) for finding in sample]
    )
    return SecretModel(Forest.fit(rows, labels), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_column: str = "text",
    path_column: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, ``n_secrets``, ``secrets`` (spans and scores) and ``redacted``.

    A candidate that scores at least ``threshold`` is a secret. Spans are zero-based, end-exclusive
    code point offsets. ``redacted`` is the text with each secret replaced, or null if it has none.
    Texts are scanned in full, and a null text or path is treated as empty. Duplicate rows are kept,
    and existing columns with the output names are overwritten. Overlapping secrets are merged and
    take the highest of their scores.
    """
    schema = StructType.fromDDL(SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def scan_text(text: str, path: str) -> tuple:
        matches = list(find_candidates(text, path))
        scores = model.scores([candidate for _, candidate in matches])
        secrets = _merge_overlapping_spans(
            (start, start + len(candidate.value), score)
            for (start, candidate), score in zip(matches, scores)
            if score >= threshold
        )
        bounds = [
            0,
            *(offset for secret in secrets for offset in secret[:2]),
            len(text),
        ]
        clean_parts = (text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return (
            len(matches),
            len(secrets),
            secrets,
            REDACTED.join(clean_parts) if secrets else None,
        )

    @F.arrow_udf(schema)
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = [(0, 0, [], None)] * len(texts)
        for i in np.flatnonzero(
            pc.match_substring_regex(texts, candidates.CANDIDATE_PREFILTER_PATTERN)
        ):
            rows[i] = scan_text(texts[i].as_py(), paths[i].as_py())
        return pa.array(rows, arrow_type)

    scan_result = scan.asNondeterministic()(
        sanitize_text(text_column), sanitize_text(path_column)
    )
    return with_struct_fields(limit_arrow_batch_size(docs), scan_result, schema.names)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_column: str = "text",
    path_column: str = "source",
    length_column: str | None = None,
) -> DataFrame:
    """Replace every secret in ``text_column`` with ``REDACTED``.

    If given, ``length_column`` is recomputed for redacted rows. All other values are unchanged.
    """
    text = F.col(text_column).alias("text")
    path = F.col(path_column).alias("source")
    scanned = scan_secrets(docs.select(F.struct("*").alias("row"), text, path), model)
    redacted_row = F.col("row").withField(text_column, F.col("redacted"))
    if length_column:
        redacted_row = redacted_row.withField(length_column, F.length("redacted"))
    row = F.when(F.col("redacted").isNull(), F.col("row")).otherwise(redacted_row)
    return scanned.select(row.alias("row")).select("row.*")


def list_candidates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Return one row per candidate, for labelling.

    The columns are the document id, ``start``, ``path``, ``before``, ``value`` and ``after``.
    The output contains the suspected credentials in plaintext.
    """
    fields = ", ".join(f"{name} string" for name in Candidate._fields)
    return_type = StructType.fromDDL(f"found array<struct<start long, {fields}>>")[
        0
    ].dataType

    @F.arrow_udf(return_type)
    def search(texts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = (
            find_candidates(text.as_py(), path.as_py())
            for text, path in zip(texts, paths)
        )
        return pa.array(
            ([(start, *candidate) for start, candidate in row] for row in matches),
            to_arrow_type(return_type),
        )

    return docs.select(
        id_column,
        F.inline(search(sanitize_text(text_column), sanitize_text(path_column))),
    )


def _merge_overlapping_spans(
    spans: Iterable[tuple[int, int, float]],
) -> list[tuple[int, int, float]]:
    """Merge overlapping spans, keeping the highest score. The input must be sorted by start."""
    merged = []
    for start, end, score in spans:
        if merged and start < merged[-1][1]:
            start, prev_end, prev_score = merged.pop()
            end = max(end, prev_end)
            score = max(score, prev_score)
        merged.append((start, end, score))
    return merged
