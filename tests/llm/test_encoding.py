"""Tests for chunked encoding and decoding, using SentencePiece as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.queries import document_tokens
from millrace.llm.tokens.encoding import decode, encode
from millrace.llm.tokens.lattice import Lattice, find_best_states
from millrace.llm.tokens.pieces import PieceVocabulary, read_model
from millrace.sources.tables import read_table
from tests.llm.corpus import documents, generate_words
from tests.support import data_folder, make_df, rows

# Append these to a serialised model to set its type to unigram or word, or to collapse whitespace.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORDS = b"\x12\x02\x18\x03"
SQUEEZING = b"\x1a\x02\x20\x01"

EDGE_CASE_TEXTS = [
    "",
    " ",
    "The internationalization of   spaces,\ttabs\nand <s> marks  ",
    "a" * 131,
    "x" + " " * 70 + "y" + "-" * 90,
    "unbrokeninternationalizationwithoutanyspaces" * 4,
    "日本語の文章と 🦜🦜 und Straßenbahnhaltestellen\x00 " * 3,
    "so many short words that whole ones lie between the cuts of a chunk " * 6,
]


@pytest.fixture(scope="module")
def pieces():
    return PieceVocabulary(read_model())


@pytest.mark.parametrize("chunk_chars", [16, 61, 4096])
def test_chunked_encoding_matches_sentencepiece_and_round_trips(
    spark, pieces, chunk_chars
):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS), "ids", "row", "window")
    encoded_df = encode(docs_df, pieces, giant_bytes=0, chunk_chars=chunk_chars)
    expected = [
        (i, pieces.processor.encode(text), True, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert rows(decode(encoded_df, pieces)) == expected


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text("aeinrst -=.é") | st.text(st.characters(codec="utf-8")), max_size=6
    )
)
def test_lattice_best_paths_match_sentencepiece(pieces, texts):
    ids, lengths = Lattice(
        pieces, pieces.normalize(pa.array(texts, pa.string()))
    ).best_paths()
    expected = [pieces.processor.encode(text) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def best_segmentation_score(text, scores, unknown):
    """Return the maximum total piece score over all segmentations, using dynamic programming."""
    best = [0]
    for end, char in enumerate(text, start=1):
        candidates = (
            best[i] + scores[text[i:end]] for i in range(end) if text[i:end] in scores
        )
        best.append(max([best[-1] + scores.get(char, unknown), *candidates]))
    return best[-1]


def test_unigram_encoding_maximises_total_score(spark):
    unigram = PieceVocabulary(read_model() + AS_UNIGRAM + SQUEEZING)
    encoded_df = encode(
        documents(spark, enumerate(EDGE_CASE_TEXTS)),
        unigram,
        giant_bytes=0,
        chunk_chars=45,
    )
    processor = unigram.processor
    scores = {
        processor.id_to_piece(i): processor.get_score(i)
        for i in range(259, len(processor))
    }
    for (_, ids, round_trip), text in zip(
        rows(encoded_df), EDGE_CASE_TEXTS, strict=True
    ):
        # Unknown characters fall back to byte pieces, which score 0. SentencePiece sums scores in
        # float32, so its path can be suboptimal.
        total_score = unigram.scores[ids].sum()
        expected_ids = processor.encode(text)
        assert total_score == best_segmentation_score(
            processor.normalize(text), scores, unknown=0
        )
        assert total_score >= unigram.scores[expected_ids].sum()
        assert processor.decode(ids) == processor.decode(expected_ids)
        assert round_trip == (processor.decode(ids) == text)


def test_encode_handles_large_duplicate_null_and_empty_input(spark, pieces):
    long_text = " ".join(generate_words(random.Random(10), 60_000, "etaoinshr"))
    docs = [
        (1, long_text),
        (1, long_text),
        (2, None),
        (3, "same"),
        (3, "same"),
        (None, long_text[:70_000]),
    ]
    expected = [
        (doc_id, pieces.processor.encode(text or ""), True) for doc_id, text in docs
    ]
    assert rows(encode(documents(spark, docs), pieces)) == expected
    assert rows(encode(documents(spark, []), pieces)) == []


def test_document_tokens_job_matches_sentencepiece(spark, pieces):
    data_dir = data_folder("sf0.001")
    docs_df = read_table(spark, data_dir, "documents")
    for row in (
        document_tokens(spark, data_dir).join(docs_df, "doc_id", "full").collect()
    ):
        expected = pieces.processor.encode(row.text)
        assert (row.ids, row.n_tokens, row.round_trip) == (
            expected,
            len(expected),
            True,
        )


def test_decode_handles_null_special_and_invalid_ids(spark, pieces):
    word_ids = pieces.processor.encode("word")
    lead_byte_id = pieces.processor.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, -5, 10**6],
        [lead_byte_id],
    ]
    decoded_df = decode(
        make_df(spark, "n int, ids array<int>", enumerate(id_lists)), pieces
    )
    expected = [None, "", "word", "word" + " ⁇ " * 3, "�"]
    assert rows(decoded_df, "n", "text") == list(enumerate(expected))


@pytest.mark.parametrize("count", [1, 2, 5, 6])
def test_find_best_states_matches_brute_force(count):
    rng = np.random.default_rng(count)
    matrices = [rng.normal(size=(3 if step else 1, 3)) for step in range(count)]

    def score_path(path):
        return sum(
            matrix[src, dst] for matrix, src, dst in zip(matrices, (0, *path), path)
        )

    assert tuple(find_best_states(matrices)) == max(
        np.ndindex(*[3] * count), key=score_path
    )


def test_rejects_unsupported_model_type_and_undersized_chunks(spark, pieces):
    with pytest.raises(ValueError, match="only unigram and byte-pair"):
        PieceVocabulary(read_model() + AS_WORDS)
    with pytest.raises(ValueError, match="longest piece"):
        encode(documents(spark, []), pieces, chunk_chars=3)
