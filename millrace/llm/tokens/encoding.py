"""SentencePiece encoding as a max-plus parallel scan, and decoding.

Large documents are split into fixed-size chunks, regardless of word or piece boundaries. Each chunk
independently yields a transfer matrix of best scores between the candidate pieces at its two
boundaries. Multiplying only these matrices determines the piece at every boundary, after which the
chunks are encoded in parallel. Smaller documents are a single chunk and skip boundary resolution.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.llm.arrays import to_list_array, row_sums, slices, iter_text_slices
from millrace.llm.frames import sanitize_text, with_text_columns
from millrace.llm.tokens.lattice import Lattice, find_best_states, transfer_matrix
from millrace.llm.tokens.pieces import PieceVocabulary
from millrace.llm.words import SHARED_WORDS_BYTES, split_before_spaces
from millrace.session import materialize, get_shuffle_partitions

LARGE_TEXT_BYTES = 1 << 16
CHUNK_CHARS = 1 << 12

# Approximate total size of the distinct words in each lattice.
LATTICE_BYTES = 1 << 17
ID_BATCH_SIZE = 1 << 18

ENCODED_SCHEMA = "ids array<int>, round_trip boolean"


def encode(
    docs: DataFrame,
    pieces: PieceVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    giant_bytes: int = LARGE_TEXT_BYTES,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Tokenize each text in full and return its document id, token ``ids`` and ``round_trip``.

    ``round_trip`` is true if the token ids decode to the original text. The ids don't depend on
    ``giant_bytes`` or ``chunk_chars``. A null text is treated as empty and has no tokens, and no
    BOS or EOS token is added. Unigram score ties are broken in favour of the longer last piece.
    Rows with null or duplicate document ids are encoded too, and other columns are ignored.
    """
    if chunk_chars < pieces.longest:
        raise ValueError(
            f"a chunk has to hold the longest piece, of {pieces.longest} characters"
        )
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    is_large = F.octet_length("text") > giant_bytes
    schema = StructType([texts.schema["id"], *StructType.fromDDL(ENCODED_SCHEMA)])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(
                pc.binary_length(batch["text"]).to_numpy(), SHARED_WORDS_BYTES
            ):
                ids = _encode_best_path(pieces, pieces.normalize(batch["text"][rows]))
                round_trips = pc.equal(_decode_ids(pieces, ids), batch["text"][rows])
                yield pa.record_batch(
                    [batch["id"][rows], ids, round_trips], schema.names
                )

    encoded_large = _encode_in_chunks(texts.filter(is_large), pieces, chunk_chars)
    encoded = (
        texts.filter(~is_large).mapInArrow(encode_batches, schema).union(encoded_large)
    )
    ids = F.col("ids")
    if not len(pieces.byte_ids):
        # Without byte fallback, consecutive unknown characters collapse into one token.
        ids = F.filter(
            ids, lambda x, i: (x != pieces.unknown) | ~x.eqNullSafe(F.get("ids", i - 1))
        )
    return encoded.select(F.col("id").alias(id_column), ids.alias("ids"), "round_trip")


def decode(
    df: DataFrame, pieces: PieceVocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into a ``text`` column, replacing any existing one.

    A null list decodes to null. Control tokens produce no text, null or out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes become the replacement character.
    """

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(id_lists.is_valid(), _decode_ids(pieces, id_lists), None)

    return df.withColumn("text", decode_batch(ids_column))


def _decode_ids(pieces: PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    parts = [pa.array([], pa.string())]
    for rows in slices(sizes, ID_BATCH_SIZE):
        ids = id_lists[rows].flatten().fill_null(pieces.unknown).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(pieces.surfaces)), ids, pieces.unknown
        )
        joined = pc.binary_join(
            to_list_array(pieces.surfaces.take(valid_ids), sizes[rows]), b""
        ).to_pylist()
        texts = (
            raw.decode(errors="replace").removeprefix(pieces.prefix) for raw in joined
        )
        parts.append(pa.array(texts, pa.string()))
    return pa.concat_arrays(parts)


def _encode_in_chunks(
    texts: DataFrame, pieces: PieceVocabulary, chunk_chars: int
) -> DataFrame:
    """Encode texts in parallel chunks.

    Each group holds the matrices or token ids of one text, so group size is bounded by text size.
    """

    def split_into_chunks(batch: pa.Array) -> list:
        normalized = pieces.normalize(batch).to_pylist()
        return [
            [
                list(_iter_chunks(text, chunk_chars, pieces.longest))
                for text in normalized
            ]
        ]

    @F.arrow_udf("scores array<double>, ends array<long>")
    def compute_transfers(
        windows: pa.Array, lefts: pa.Array, rights: pa.Array
    ) -> pa.Array:
        chunks = zip(windows.to_pylist(), lefts.to_pylist(), rights.to_pylist())
        transfers = [(*transfer_matrix(pieces, *chunk), chunk[2]) for chunk in chunks]
        return pa.array(
            {"scores": m.ravel(), "ends": ends - right} for m, ends, right in transfers
        )

    def encode_segments(batch: pa.Array) -> list:
        return [_encode_best_path(pieces, batch)]

    chunks_schema = "chunks array<struct<window string, left long, right long>>"
    doc_keys = {"row": F.monotonically_increasing_id(), "original": F.xxhash64("text")}
    # Materialize before repartitioning so that a retried task can't assign different row ids.
    chunks = materialize(
        with_text_columns(
            texts.withColumns(doc_keys), "text", split_into_chunks, chunks_schema
        )
        .select(*doc_keys, "id", F.posexplode("chunks").alias("place", "chunk"))
        .select(*doc_keys, "id", F.col("place").cast("long"), "chunk.*")
    ).repartition(get_shuffle_partitions(texts.sparkSession), "row", "place")

    matrices = chunks.select(
        "row", "place", compute_transfers("window", "left", "right").alias("transfer")
    )
    boundaries = matrices.groupBy("row").applyInArrow(
        _resolve_chunk_boundaries, "row long, place long, skip long, overhang long"
    )
    segment_text = F.expr(
        "substring(window, int(left + skip + 1), int(right + overhang - left - skip))"
    )
    segments = chunks.join(boundaries, ["row", "place"]).withColumn(
        "text", segment_text
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("place", "ids")))
    encoded = (
        with_text_columns(
            segments, "text", encode_segments, "ids array<int>", SHARED_WORDS_BYTES
        )
        .groupBy(*doc_keys)
        .agg(F.first("id").alias("id"), F.flatten(sorted_chunks["ids"]).alias("ids"))
    )
    round_trips = doc_keys["original"] == F.col("original")
    return decode(encoded, pieces).select("id", "ids", round_trips.alias("round_trip"))


def _iter_chunks(text: str, size: int, margin: int) -> Iterator[dict]:
    """Yield each chunk with ``margin`` characters of context per side, and its boundary offsets."""
    for start in range(0, max(1, len(text)), size):
        offset = max(0, start - margin)
        end = min(len(text), start + size)
        yield {
            "window": text[offset : end + margin],
            "left": start - offset,
            "right": end - offset,
        }


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Compute how far the best path's pieces extend past each chunk's boundaries in one text."""
    chunks = chunks.sort_by("place")
    transfers = chunks["transfer"].combine_chunks()
    ends = [row.values.to_numpy() for row in transfers.field("ends")]
    matrices = [
        row.values.to_numpy().reshape(-1, len(states))
        for row, states in zip(transfers.field("scores"), ends)
    ]
    overhangs = [states[best] for states, best in zip(ends, find_best_states(matrices))]
    columns = [chunks["row"], chunks["place"], [0, *overhangs[:-1]], overhangs]
    return pa.table(columns, ["row", "place", "skip", "overhang"])


def _encode_best_path(pieces: PieceVocabulary, texts: pa.Array) -> pa.ListArray:
    """Return the best-path token ids of each normalized text, encoding each distinct word once."""
    words = split_before_spaces(texts)
    parts = [words.distinct[:0], *iter_text_slices(words.distinct, LATTICE_BYTES)]
    ids, sizes = map(
        np.concatenate, zip(*(Lattice(pieces, part).best_paths() for part in parts))
    )
    ordered_ids = to_list_array(ids, sizes).take(words.codes).flatten()
    return to_list_array(ordered_ids, row_sums(sizes[words.codes], words.counts))
