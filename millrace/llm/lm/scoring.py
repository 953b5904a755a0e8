"""Train a language model on a full corpus and score whole texts with it.

A text is tokenized into its words followed by an end token. Exact word counts are kept in a
DataFrame: only the most frequent are sent to the tasks, and the rest are looked up with a join.
The neural model's vocabulary has as many words as are needed to cover a given fraction of the
corpus, plus one rare token for all other words. That token's probability is split in proportion
to their smoothed counts, so probabilities sum to 1 over the vocabulary plus one unknown word.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    row_sums,
    iter_text_slices,
)
from millrace.llm.frames import sanitize_text, with_text_columns
from millrace.llm.lm.log_bilinear import LogBilinear, pack_state_rows, unpack_state_rows
from millrace.llm.words import (
    END,
    EncodedWords,
    is_among_most_frequent,
    split_words,
    count_words,
)
from millrace.session import materialize, get_shuffle_partitions

END_TOKEN, RARE_TOKEN, FIRST_WORD_TOKEN = range(3)

# Longer words are still counted and scored, but are left out of the vocabulary sent to tasks.
MAX_FREQUENT_WORD_LENGTH = 64
# Model updates are split into this many shards so that they can be averaged in parallel.
STATE_SHARDS = 64


@dataclass(frozen=True)
class CorpusModel:
    """A fitted model: ``frequent`` and ``infrequent`` word counts, and the trained network."""

    frequent: pa.Table
    infrequent: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    rare_mass: int
    network: LogBilinear


def fit_corpus_model(
    docs: DataFrame,
    text_column: str = "text",
    network_words: int | None = None,
    frequent_words: int = 200_000,
    context: int = 3,
    dimensions: int = 16,
    classes: int = 48,
    folds: int = 3,
    epochs: int = 1,
    coverage: float = 0.9,
) -> CorpusModel:
    """Count all words and train the network for ``epochs`` passes over the corpus.

    The network's vocabulary is the most frequent words that make up ``coverage`` of all word
    occurrences, including ties but excluding words seen once. ``network_words`` overrides its size.

    Texts are split into ``folds`` by hash and the folds are processed in sequence. For each fold,
    every task trains a local copy of the network and the copies are averaged, so the result depends
    slightly on partitioning. Null texts are treated as empty, and rows are not deduplicated.
    """
    counts_df = materialize(count_words(docs, text_column))
    is_end = F.col("word") == END
    totals_df = counts_df.agg(
        F.sum(F.when(is_end, F.col("count"))), F.sum("count"), F.count("*")
    )
    n_texts, n_tokens, n_distinct = (total or 0 for total in totals_df.first())

    is_short = ~is_end & (F.octet_length("word") <= MAX_FREQUENT_WORD_LENGTH)
    if network_words is None:
        network_words = _get_vocab_size_for_coverage(
            counts_df.filter(is_short), coverage * (n_tokens - n_texts)
        )
    n_frequent = max(frequent_words, network_words)
    is_frequent = is_short & is_among_most_frequent(
        counts_df.filter(is_short), n_frequent
    )
    frequent = counts_df.filter(is_frequent).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])

    network_vocab = frequent.take(np.arange(min(network_words, len(frequent))))
    smoothed_counts = network_vocab["count"].to_numpy() + 1
    rare_mass = max(
        1, n_tokens + n_distinct + 1 - (n_texts + 1) - int(smoothed_counts.sum())
    )
    network = LogBilinear(
        np.append([n_texts + 1, rare_mass], smoothed_counts),
        context,
        dimensions,
        classes,
    )
    corpus_df = docs.select(sanitize_text(text_column).alias("text"))
    for step in range(epochs * folds):
        fold_df = corpus_df.filter(
            F.pmod(F.xxhash64("text"), F.lit(folds)) == step % folds
        )
        network.state += _compute_mean_update(
            fold_df, network, network_vocab["word"].combine_chunks(), step
        )
    infrequent_df = counts_df.filter(~is_frequent & ~is_end)
    return CorpusModel(
        frequent, infrequent_df, n_texts, n_tokens, n_distinct, rare_mass, network
    )


def score_texts(
    docs: DataFrame,
    model: CorpusModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the text's log10 probability under the network, and ``base_score`` is the same
    under a unigram model with add-one smoothing. ``n_known`` counts tokens seen in training. Null
    and empty texts contain only the end token. Every row is scored regardless of its id, and other
    columns are ignored. A model fitted on no data returns 0 for ``n_known`` and ``base_score``.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    schema = "n_tokens long, n_known long, log_counts double, score double, others array<string>"
    scored_df = with_text_columns(texts_df, "text", _make_scorer(model), schema).drop(
        "text"
    )
    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )

    infrequent_df = scored_df.select("row", F.explode("others").alias("word")).join(
        model.infrequent, "word"
    )
    adjustments_df = infrequent_df.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more"),
    )
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    log_counts = F.col("log_counts") + F.zeroifnull("more")
    score = F.col("score") + F.zeroifnull("more")
    return scored_df.join(adjustments_df, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10), -score / F.col("n_tokens")).alias("perplexity"),
    )


def _get_vocab_size_for_coverage(counts_df: DataFrame, tokens_to_cover: float) -> int:
    """Count the top words needed to reach ``tokens_to_cover``, including ties but not singletons."""
    histogram_df = (
        counts_df.filter(F.col("count") > 1).groupBy("count").agg(F.count("*"))
    )
    vocab_size = 0
    for count, n_words in sorted(histogram_df.collect(), reverse=True):
        if tokens_to_cover <= 0:
            break
        vocab_size = vocab_size + n_words
        tokens_to_cover = tokens_to_cover - count * n_words
    return vocab_size


def _get_word_ranks(words: EncodedWords, vocab: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocab``, or ``len(vocab)`` if it is out of vocabulary."""
    indices = pc.index_in(vocab, words.distinct).fill_null(-1).to_numpy()
    ranks = np.full(len(words.distinct), len(vocab))
    ranks[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
    return ranks[words.codes]


def _ranks_to_tokens(
    ranks: np.ndarray, counts: np.ndarray, network: LogBilinear
) -> np.ndarray:
    tokens = ranks + FIRST_WORD_TOKEN
    tokens[tokens >= network.tokens] = RARE_TOKEN
    return np.insert(tokens, lengths_to_offsets(counts)[1:], END_TOKEN)


def _compute_mean_update(
    texts: DataFrame, network: LogBilinear, vocab: pa.Array, seed: int
) -> np.ndarray:
    """Train for one pass on each partition and return the mean update, weighted by token count."""
    shard_shapes = [
        shard.shape for shard in np.array_split(network.state, STATE_SHARDS)
    ]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network, weight = copy.deepcopy(network), 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for words in map(split_words, iter_text_slices(batch["text"])):
                tokens = _ranks_to_tokens(
                    _get_word_ranks(words, vocab), words.counts, local_network
                )
                local_network.train(tokens, words.counts + 1, rng)
                weight += len(tokens)
        if weight:
            local_network.state -= network.state
            shards = np.array_split(local_network.state, STATE_SHARDS)
            yield from (
                _encode_sparse_update(shard_id, weight, delta)
                for shard_id, delta in enumerate(shards)
            )

    def average_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = None, 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            total = np.zeros(shard_shapes[row["part"]]) if total is None else total
            _apply_sparse_update(total, row["rows"], row["change"], row["weight"])
            weight += row["weight"]
        yield _encode_sparse_update(row["part"], weight, total / weight)

    schema = "part long, weight long, rows binary, change binary"
    updates_df = texts.mapInArrow(train_partition, schema)
    by_shard = updates_df.repartition(
        get_shuffle_partitions(texts.sparkSession), "part"
    ).groupBy("part")
    mean_update = np.zeros_like(network.state)
    shards = np.array_split(mean_update, STATE_SHARDS)
    for shard_mean in by_shard.applyInArrow(average_shard, schema).collect():
        _apply_sparse_update(
            shards[shard_mean.part], shard_mean.rows, shard_mean.change
        )
    return mean_update


def _encode_sparse_update(
    shard_id: int, weight: int, delta: np.ndarray
) -> pa.RecordBatch:
    """Encode only a shard's changed rows, so a task sends no updates for words it hasn't seen."""
    is_changed = delta.any(axis=1)
    payload = {
        "rows": [np.packbits(is_changed).tobytes()],
        "change": [pack_state_rows(delta[is_changed])],
    }
    return pa.record_batch({"part": [shard_id], "weight": [weight], **payload})


def _apply_sparse_update(
    shard: np.ndarray, row_bitmap: bytes, delta: bytes, weight: int = 1
) -> None:
    is_changed = np.unpackbits(
        np.frombuffer(row_bitmap, np.uint8), count=len(shard)
    ).view(bool)
    shard[is_changed] += weight * unpack_state_rows(delta, shard.shape[1]).astype(
        shard.dtype
    )


def _make_scorer(model: CorpusModel):
    """Build a scorer that uses only the frequent vocabulary and also returns the unmatched words."""
    vocab = model.frequent["word"].combine_chunks()
    network = model.network
    n_texts = model.texts
    log_counts = np.log10(np.append(model.frequent["count"].to_numpy(), 0) + 1)
    is_rare = np.arange(len(log_counts)) + FIRST_WORD_TOKEN >= network.tokens
    rare_log_probs = (log_counts - math.log10(model.rare_mass)) * is_rare

    def score_batch(texts: pa.Array) -> list:
        words = split_words(texts)
        ranks = _get_word_ranks(words, vocab)
        lengths = words.counts + 1
        log_probs = network.log_probabilities(
            _ranks_to_tokens(ranks, words.counts, network), lengths
        )
        is_unmatched = ranks == len(vocab)
        n_unmatched = row_sums(is_unmatched, words.counts)
        return [
            lengths,
            words.counts - n_unmatched + (n_texts > 0),
            row_sums(log_counts[ranks], words.counts) + math.log10(n_texts + 1),
            row_sums(log_probs, lengths) / math.log(10)
            + row_sums(rare_log_probs[ranks], words.counts),
            to_list_array(words.distinct.take(words.codes[is_unmatched]), n_unmatched),
        ]

    return score_batch
