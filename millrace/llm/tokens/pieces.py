"""Load a SentencePiece model into the lookup tables used by the lattice search."""

import math
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker. The lookup tables use a literal space instead.
SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece model protobuf.
TRAINER_SPEC = 2
MODEL_TYPE = 3
USER_DEFINED_SYMBOLS = 31
NORMALIZER_SPEC = 3
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
UNIGRAM, BYTE_PAIR = 1, 2

CODE_POINT_BITS = 21
PAIR_CACHE_SIZE = 1_048_573


def read_model(path: str | None = None) -> bytes:
    """Read a local model file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a SentencePiece model, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    ).read_bytes()


class PieceVocabulary:
    """The vocabulary of a unigram or byte-pair encoding (BPE) model whose pieces don't span words.

    A unigram model selects the segmentation with the highest total score. The BPE segmentation is
    the only one in which every adjacent pair, encoded in isolation, yields the same two pieces.
    Scoring all other pairs as negative infinity makes BPE a best-path search as well.
    """

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        trainer = _parse_submessage(model, TRAINER_SPEC)
        normalizer = _parse_submessage(model, NORMALIZER_SPEC)
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        self.merges = model_type == BYTE_PAIR
        self.prefix = " " * normalizer.get(ADD_DUMMY_PREFIX, 1)
        self.rewrites = any(
            [normalizer.get(CHARACTER_MAP), normalizer.get(REMOVE_EXTRA_SPACES, 1)]
        )

        ids = self._read_pieces()
        spans_words = any(re.search("[^ ] ", piece) for piece in ids)
        if (
            model_type not in (UNIGRAM, BYTE_PAIR)
            or USER_DEFINED_SYMBOLS in trainer
            or spans_words
        ):
            raise ValueError(
                "only unigram and byte-pair models with pieces inside words are read"
            )
        self._index(self._record_merges(ids) if self.merges else ids)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization to ``texts``, which must not contain nulls."""
        texts = texts.cast(pa.string())
        if self.rewrites:
            texts = pa.array(
                map(self.processor.normalize, texts.to_pylist()), pa.string()
            )
        else:
            prefixes = pc.if_else(pc.equal(texts, ""), "", self.prefix)
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        if pc.any(pc.match_substring_regex(texts, SPACE_MARK)).as_py():
            return pc.replace_substring(texts, SPACE_MARK, " ")
        return texts

    def extend(self, nodes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each trie node by one character. Return 0, the root, where there is no match."""
        return self._branches.get_indexer((nodes << CODE_POINT_BITS) | code_points) + 1

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of pieces unmerged. Recent results are cached."""
        pairs = left * len(self.scores) + right
        slots = pairs % PAIR_CACHE_SIZE
        entries = self._answers[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            codes, distinct = pd.factorize(pairs[misses])
            new_entries = distinct << 1 | self._stay_apart(
                *np.divmod(distinct, len(self.scores))
            )
            entries[misses] = self._answers[slots[misses]] = new_entries[codes]
        return (entries & 1).astype(bool)

    @cached_property
    def _answers(self) -> np.ndarray:
        return np.full(PAIR_CACHE_SIZE, -1, np.int64)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in score order and check that none crosses their boundary."""
        is_separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = self._first_stage[left]
        right = self._first_stage[right]
        while len(active):
            boundary_pairs = (
                self._right_ends[left] * len(self.scores) + self._left_ends[right]
            )
            boundary_scores = self._merge_scores[
                self._mergeable.get_indexer(boundary_pairs)
            ]
            left_scores = self._next_scores[left]
            right_scores = self._next_scores[right]
            # Ties are broken in favour of the leftmost merge.
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_separate[active[crosses_boundary]] = False
            is_pending = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -math.inf
            )
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            active = active[is_pending]
            left = left[is_pending]
            right = right[is_pending]
        return is_separate

    def _read_pieces(self) -> dict[str, int]:
        """Load each id's score and surface form, and return the ids of pieces that match text."""
        processor = self.processor
        ids = {}
        surfaces = []
        byte_ids = {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(piece_id):
                    ids[piece] = piece_id
        self.unknown = processor.unk_id()
        self.surfaces = pa.array(surfaces, pa.binary())
        self.byte_ids = np.array(
            [piece_id for _, piece_id in sorted(byte_ids.items())], np.int32
        )
        self.scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(processor))]
        )
        self.scores[self.unknown] = self.scores[list(ids.values())].min() - 10
        return ids

    def _record_merges(self, ids: dict[str, int]) -> dict[str, int]:
        """Record each piece's BPE merge sequence and return the pieces reachable by merging."""
        piece_scores = {piece: self.scores[piece_id] for piece, piece_id in ids.items()}
        stages = [(self.unknown, self.unknown, -math.inf)]
        reachable = {}
        self._first_stage = np.zeros(len(self.scores), np.int64)
        for piece, piece_id in ids.items():
            self._first_stage[piece_id], symbols = len(stages), list(piece)
            while True:
                scores = [
                    piece_scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                end_ids = (ids.get(symbols[end], self.unknown) for end in (0, -1))
                stages.append((*end_ids, best_score := max(scores, default=-math.inf)))
                if best_score == -math.inf:
                    break
                i = scores.index(best_score)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            if len(symbols) == 1:
                reachable[piece] = piece_id
        self._left_ends, self._right_ends, self._next_scores = map(
            np.array, zip(*stages)
        )

        pair_scores = {
            ids[piece[:split]] * len(self.scores) + ids[piece[split:]]: score
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._mergeable = pd.Index(list(pair_scores), np.int64)
        self._merge_scores = np.array([*pair_scores.values(), -math.inf])
        self.scores = np.zeros(len(self.scores))
        return reachable

    def _index(self, ids: dict[str, int]) -> None:
        """Build the trie. ``piece_at`` maps a node to the id of the piece ending there, or -1."""
        branches, terminal_nodes = {}, []
        for piece in ids:
            node = 0
            for char in piece:
                node = branches.setdefault(
                    node << CODE_POINT_BITS | ord(char), len(branches) + 1
                )
            terminal_nodes.append(node)
        self._branches = pd.Index(list(branches), np.int64)
        self.piece_at = np.full(len(branches) + 1, -1)
        self.piece_at[terminal_nodes] = list(ids.values())
        self.longest = max(map(len, ids))


def _parse_submessage(model: bytes, field_number: int) -> dict[int, int | bytes]:
    return dict(
        _fields(
            b"".join(
                value for number, value in _fields(model) if number == field_number
            )
        )
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an int for varints, otherwise bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        fixed_size = {1: 8, 5: 4}.get(tag & 7)
        value, offset = (
            (fixed_size, offset) if fixed_size else _read_varint(message, offset)
        )
        if tag & 7:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
