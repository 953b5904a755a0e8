"""Language identification using averaged hashed subword embeddings (Joulin et al., 2016).

Each text is represented by the mean embedding of its words' character n-grams and classified with
a linear softmax layer. The model is fitted on a bounded sample and then applied to whole texts.
"""

import itertools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.lookups import map_lookup
from millrace.llm.arrays import (
    code_points,
    get_row_indices,
    row_sums,
    softmax,
    iter_text_slices,
)
from millrace.llm.frames import sanitize_text, with_text_columns
from millrace.llm.words import split_words
from millrace.operators.ranking import top_n_per_group

UNDETERMINED = "und"
LETTER = r"\p{L}"

BUCKET_BITS = 18
MAX_SUBWORD_LENGTH = 4
DIMENSIONS = 16
STEPS, BATCH_SIZE, LEARNING_RATE = 800, 32, 2.0

# Excerpt lengths vary over this range so that calibration covers both short and long texts.
SHORTEST_EXCERPT, LONGEST_EXCERPT = 4, 512
MAX_EXCERPTS_PER_TEXT = 32
CALIBRATION_SPLIT_DIVISOR = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted, fixed-size language classifier. ``embeddings`` has one column per hash bucket.

    The logits of a text with ``n`` subwords are multiplied by ``sharpness * n ** growth``.
    """

    languages: list[str]
    log_prior: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    is_seen: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    least_score: float = 0.5
    least_familiarity: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count and fraction of subwords seen in training."""
        words = split_words(texts)
        tables = [*self.embeddings, self.is_seen]
        word_totals = np.zeros((len(tables) + 1, len(words.distinct)))
        for buckets, counts in _hash_subwords(words.distinct):
            word_totals += [
                *(row_sums(table[buckets], counts) for table in tables),
                counts,
            ]
        *sums, n_seen, n_subwords = (
            row_sums(values[words.codes], words.counts) for values in word_totals
        )
        n_subwords = np.maximum(n_subwords, 1)
        return (
            (np.array(sums) / n_subwords).T @ self.output,
            n_subwords,
            n_seen / n_subwords,
        )

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return softmax(
            logits * (self.sharpness * n_subwords**self.growth)[:, None]
            + self.log_prior
        )

    def predict(self, texts: pa.Array) -> list:
        """Return the predicted language, its probability and a rejection flag for each text."""
        logits, n_subwords, coverage = self.evidence(texts)
        probs = self.probabilities(logits, n_subwords)
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        can_classify = has_letter & self.is_seen.any()
        predictions = np.where(
            can_classify, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = probs.max(axis=1) * can_classify
        is_low_confidence = (scores < self.least_score) | (
            coverage < self.least_familiarity
        )
        return [predictions, scores, ~has_letter | (can_classify & is_low_confidence)]


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 24_000,
    min_score: float = 0.6,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a classifier on at most ``max_examples`` excerpts, with an equal quota per language.

    Excerpts from a fifth of the texts are held out for calibration, so that an accepted prediction
    is correct with probability at least ``min_score``. Class priors are computed from all rows.
    Rows with a null label or no letters are ignored; if none remain, the model always predicts
    ``und``. The result is deterministic and independent of how the input is partitioned.
    """
    labelled_df = docs.select(
        F.col(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    ).filter(F.col("label").isNotNull() & F.col("text").rlike(LETTER))
    label_counts = dict(labelled_df.groupBy("label").count().take(max_examples + 1))
    if len(label_counts) > max_examples:
        raise ValueError(
            f"{label_column} has more values than the {max_examples} examples allowed"
        )
    if not label_counts:
        zeros = np.zeros((1, 1 << BUCKET_BITS), np.float32)
        return LanguageModel(
            [UNDETERMINED], np.zeros(1), zeros, np.zeros((1, 1)), zeros[0] > 0
        )

    languages = sorted(label_counts)
    prior = np.array([label_counts[name] for name in languages]) / sum(
        label_counts.values()
    )
    sample = (
        _sample_excerpts(labelled_df, label_counts, max_examples // len(label_counts))
        .toArrow()
        .sort_by("draw")
    )
    texts = sample["excerpt"].combine_chunks()
    labels = pc.index_in(sample["label"], pa.array(languages)).to_numpy()
    is_held_out = sample["origin"].to_numpy() % CALIBRATION_SPLIT_DIVISOR == 0
    is_held_out &= np.isin(labels, labels[~is_held_out])

    weights = _train(texts.filter(~is_held_out), labels[~is_held_out], len(languages))
    model = LanguageModel(languages, np.log(prior), *weights, least_score=min_score)
    calibration_mask = is_held_out if is_held_out.any() else ~is_held_out
    return _calibrate(model, texts.filter(calibration_mask), labels[calibration_mask])


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``rejected``, based on each row's full text.

    A prediction is rejected if its calibrated score is below the model's threshold, or if the text
    consists mostly of subwords unseen in training (e.g. another script). Null texts and texts with
    no letters get ``und`` with score 0 and are rejected. Ties are broken alphabetically. Every row
    is scored independently, including duplicates, and columns with the same names are replaced.

    A model fitted on no data cannot estimate confidence, so it only rejects texts with no letters.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_text_columns(docs, text_column, model.predict, schema)


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Drop rows with a rejected prediction, preserving all input columns regardless of name."""
    nested_df = docs.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    return identify_language(nested_df, model).filter("NOT rejected").select("row.*")


def _sample_excerpts(
    labelled_df: DataFrame, label_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample up to ``quota`` excerpts per language, hashing the text to pick offsets and lengths."""

    def hash_uniform(*columns) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / (1 << 52)

    sampling_rate = F.lit(quota) / map_lookup(F.col("label"), label_counts)
    excerpt_indices = F.sequence(
        F.lit(1), F.least(F.ceil(sampling_rate), F.lit(MAX_EXCERPTS_PER_TEXT))
    )
    sampled_df = (
        labelled_df.withColumn("origin", F.xxhash64("text"))
        .filter(hash_uniform("origin") < sampling_rate)
        .withColumn("turn", F.explode(excerpt_indices))
        .withColumn("draw", F.xxhash64("origin", "turn", "label"))
    )
    length = (
        F.pow(F.lit(LONGEST_EXCERPT / SHORTEST_EXCERPT), hash_uniform("draw"))
        * SHORTEST_EXCERPT
    )
    start = hash_uniform("draw", "turn") * F.greatest(
        F.length("text") - length, F.lit(0)
    )
    excerpt = F.substring("text", start.cast("int") + 1, length.cast("int"))
    excerpts_df = sampled_df.select(
        "label", "origin", "draw", excerpt.alias("excerpt")
    ).distinct()
    return top_n_per_group(excerpts_df, ["label"], [F.col("draw")], quota)


def _hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened hash buckets and per-text n-gram counts for each n-gram length.

    Any character other than a letter or mark is a word boundary, allowed only at an n-gram's ends.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    points, lengths = code_points(pc.binary_join_element_wise("", lowercased, "", " "))
    is_letter = np.bincount(points) > 0
    for point in np.flatnonzero(is_letter):
        is_letter[point] = unicodedata.category(chr(point))[0] in "LM"
    in_word = is_letter[points]
    points = points * in_word
    hashes = np.ones(len(points), np.uint32)
    has_valid_interior = np.ones(len(points), bool)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(points, -offset)) * np.uint32(
            0x9E3779B1
        )
        if offset >= 2:
            has_valid_interior &= np.roll(in_word, 1 - offset)
        is_subword = (
            has_valid_interior if offset >= 2 else in_word | np.roll(in_word, -offset)
        )
        buckets = (hashes[is_subword] >> (32 - BUCKET_BITS)).astype(np.intp)
        yield buckets, row_sums(is_subword, lengths)


def _train(
    texts: pa.Array, labels: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, n_classes)).astype(np.float32)
    is_seen = np.zeros(1 << BUCKET_BITS, bool)
    for step in range(STEPS):
        batch = rng.integers(len(texts), size=BATCH_SIZE)
        buckets, counts = zip(*_hash_subwords(texts.take(batch)))
        active_buckets, columns = np.unique(
            np.concatenate(buckets), return_inverse=True
        )
        flat_indices = (
            np.concatenate([get_row_indices(count) for count in counts])
            * len(active_buckets)
            + columns
        )
        term_counts = np.bincount(
            flat_indices, minlength=BATCH_SIZE * len(active_buckets)
        ).reshape(BATCH_SIZE, len(active_buckets))
        term_freqs = (
            term_counts / np.maximum(term_counts.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)

        hidden = term_freqs @ embeddings[active_buckets]
        error = softmax(hidden @ output)
        error[np.arange(BATCH_SIZE), labels[batch]] -= 1
        error *= LEARNING_RATE * (1 - step / STEPS)
        embeddings[active_buckets] -= term_freqs.T @ (error @ output.T)
        output -= hidden.T @ error / BATCH_SIZE
        is_seen[active_buckets] = True
    # Project the embeddings onto the output layer's column space. The logits are unchanged.
    basis, output = np.linalg.qr(output)
    return np.ascontiguousarray((embeddings @ basis).T), output, is_seen


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Fit the temperature by maximum likelihood and set the minimum subword coverage to accept.

    Some excerpts, such as quotations, aren't in their document's language. This label noise rate
    is fitted too, since it would otherwise make the model underconfident on every text.
    """
    results = [model.evidence(chunk) for chunk in iter_text_slices(texts)]
    logits, n_subwords, coverage = map(np.concatenate, zip(*results))
    priors = np.exp(model.log_prior)[labels]
    weights = priors / np.bincount(labels)[labels]
    noise_rates = np.geomspace(1e-4, 0.5, 12)[:, None]

    def loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logits, n_subwords)[
            np.arange(len(labels)), labels
        ]
        return -(
            np.log((1 - noise_rates) * label_probs + noise_rates * priors) @ weights
        ).max()

    grid = itertools.product(np.geomspace(0.005, 20, 31), np.linspace(0, 1, 5))
    model = min((replace(model, sharpness=a, growth=b) for a, b in grid), key=loss)
    return replace(model, least_familiarity=float(np.median(coverage)) / 3)
