"""Vectorized Viterbi search over the piece lattices of many strings, in the max-plus semiring."""

import math

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    code_points,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    runs,
)
from millrace.llm.tokens.pieces import PieceVocabulary


class Lattice:
    """All piece matches in a batch of strings, as edge arrays ``start``, ``end`` and ``piece``.

    Positions are character offsets into the concatenated strings. A position that no edge spans
    lies on every path, so the segments between these ``breaks`` are searched in parallel, one
    character per step.
    """

    def __init__(self, pieces: PieceVocabulary, strings: pa.Array):
        self.pieces = pieces
        self.points, self.lengths = code_points(strings)
        self.bounds = lengths_to_offsets(self.lengths)
        is_boundary = np.zeros(len(self.points) + 1, bool)
        is_boundary[self.bounds] = True

        ends = np.arange(len(self.points))
        nodes = np.zeros_like(ends)
        max_ends = ends + 1
        edges = []
        for length in range(1, pieces.longest + 1):
            nodes = pieces.extend(nodes, self.points[ends])
            ends = ends + 1
            piece_ids = pieces.piece_at[nodes]
            if length == 1:
                piece_ids[piece_ids < 0] = pieces.unknown
            matches = np.flatnonzero(piece_ids >= 0)
            edges.append((ends[matches] - length, ends[matches], piece_ids[matches]))
            max_ends[edges[-1][0]] = edges[-1][1]
            active = np.flatnonzero((nodes > 0) & ~is_boundary[ends])
            nodes, ends = nodes[active], ends[active]
        self.start, self.end, self.piece = map(np.concatenate, zip(*edges))
        max_ends = np.append(0, np.maximum.accumulate(max_ends))
        self.breaks = np.flatnonzero(max_ends == np.arange(len(max_ends)))

    def search(self, first_lengths: np.ndarray | None = None) -> np.ndarray:
        """Return, for each edge, the best path score from its segment's start through that edge.

        If ``first_lengths`` is given, each string's path must begin with the piece of that length.
        """
        size = len(self.points) + 1
        # An unpickled array has a copy of NumPy's built-in dtype, which makes ufunc.at far slower.
        path_scores = self.pieces.scores.view(np.float64)[self.piece]
        if first_lengths is not None:
            required = np.zeros(size, np.int64)
            required[self.bounds[:-1]] = first_lengths
            required = required[self.start]
            path_scores[(required > 0) & (required != self.end - self.start)] = (
                -math.inf
            )

        widths = np.diff(self.breaks)
        depths = np.append(0, concat_ranges(np.ones_like(widths), widths))
        steps = depths.astype(np.min_scalar_type(depths.max()))[self.end]
        order = np.argsort(steps, kind="stable")
        # Map each segment's start to position 0, which has score 0 and allows any next piece.
        origins = np.arange(size)
        origins[self.breaks] = 0
        self._best, self._before = np.full(size, -math.inf), np.zeros(size, np.int64)
        self._best[0], self._last = 0, np.full(size, self.pieces.unknown)

        for step in runs(steps[order]):
            edges = order[step]
            sources = origins[self.start[edges]]
            scores = path_scores[edges] + self._best[sources]
            if self.pieces.merges:
                allowed = self.pieces.may_follow(self._last[sources], self.piece[edges])
                scores = np.where(allowed, scores, -math.inf)
            path_scores[edges], ends = scores, self.end[edges]
            np.maximum.at(self._best, ends, scores)
            # Edges are ordered shortest first, so ties are broken in favour of the longest piece.
            best_edges = edges[np.flatnonzero(scores == self._best[ends])]
            ends = self.end[best_edges]
            self._before[ends], self._last[ends] = (
                self.start[best_edges],
                self.piece[best_edges],
            )
        return path_scores

    def score_before(self, row: int, position: int) -> float:
        """Sum the scores of a string's complete segments up to ``position``, after ``search``."""
        first, last = np.searchsorted(
            self.breaks, [self.bounds[row], position], side="right"
        )
        return self._best[self.breaks[first:last]].sum()

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated best-path token ids and the token count of each string."""
        self.search()
        on_path = np.zeros(len(self.points) + 1, bool)
        pos, stop = self.breaks[1:], self.breaks[:-1]
        while len(pos):
            on_path[pos] = True
            pos = self._before[pos]
            pos, stop = pos[pos > stop], stop[pos > stop]

        ids = self._last[on_path].astype(np.int32)
        sizes = on_path[1:].astype(np.int64)
        if (
            len(self.pieces.byte_ids)
            and (is_unknown := ids == self.pieces.unknown).any()
        ):
            positions = np.flatnonzero(sizes)[is_unknown]
            sizes[positions] += np.searchsorted(
                [0x7F, 0x7FF, 0xFFFF], self.points[positions]
            )
            utf8 = self.points[positions].tobytes().decode("utf-32-le").encode()
            ids = np.repeat(ids, sizes[sizes > 0])
            ids[ids == self.pieces.unknown] = self.pieces.byte_ids[
                np.frombuffer(utf8, np.uint8)
            ]
        return ids, row_sums(sizes, self.lengths)


def transfer_matrix(
    pieces: PieceVocabulary, window: str, left: int, right: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's transfer matrix and the end offsets of its exit states.

    The matrix holds the best score from each state at boundary ``left`` to each state at ``right``.
    A state is a piece that starts before a boundary and ends at or after it; the start of a text
    has one empty state. ``window`` must extend the maximum piece length beyond both boundaries.
    """
    entries, exits = _get_boundary_states(pieces, window, left), _get_boundary_states(
        pieces, window, right
    )
    ends = np.array([end for _, end in exits])
    # Skip complete words between the boundaries, since they add the same constant to every path.
    inner_start = window.find(
        " ", left + pieces.longest, max(0, right - pieces.longest)
    )
    inner_end = window.rfind(" ", left + pieces.longest, max(0, right - pieces.longest))
    if 0 < inner_start and " " not in (window[inner_start - 1], window[inner_end - 1]):
        window, skipped = (
            window[:inner_start] + window[inner_end:],
            inner_end - inner_start,
        )
        exits = [(start - skipped, end - skipped) for start, end in exits]

    lattice = Lattice(pieces, pa.array([window[start:] for start, _ in entries]))
    path_scores = lattice.search(np.array([end - start for start, end in entries]))
    keys = lattice.start * (pieces.longest + 1) + lattice.end - lattice.start
    order = np.argsort(keys)

    def get_path_score(row: int, start: int, end: int) -> float:
        if start == end:
            return 0.0
        if start < entries[row][1] and (start, end) != entries[row]:
            return -math.inf
        position = lattice.bounds[row] + start - entries[row][0]
        key = position * (pieces.longest + 1) + end - start
        edge = order[np.searchsorted(keys, key, sorter=order)]
        return path_scores[edge] + lattice.score_before(row, position)

    matrix = [
        np.array([get_path_score(row, *state) for state in exits])
        - get_path_score(row, *entry)
        for row, entry in enumerate(entries)
    ]
    return np.array(matrix), ends


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return each matrix's exit state on the overall best path from the single initial state.

    Adjacent matrices are multiplied in a tree reduction (up-sweep), and intermediate states are
    chosen in the down-sweep. Products are shifted to a maximum of 0, so scores stay small at any
    length.
    """
    if len(matrices) == 1:
        return [int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    unpaired = matrices[2 * len(pairs) :]
    parent_states = find_best_states(
        [product - product.max() for product in products] + unpaired
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, [0, *parent_states], parent_states
    ):
        states += [int((left[entry_state] + right[:, exit_state]).argmax()), exit_state]
    return states + parent_states[len(pairs) :]


def _get_boundary_states(
    pieces: PieceVocabulary, window: str, boundary: int
) -> list[tuple[int, int]]:
    offset = max(0, boundary - pieces.longest)
    lattice = Lattice(pieces, pa.array([window[offset : boundary + pieces.longest]]))
    starts = lattice.start + offset
    ends = lattice.end + offset
    at_boundary = (starts < boundary) & (ends >= boundary)
    return sorted(zip(starts[at_boundary].tolist(), ends[at_boundary].tolist())) or [
        (0, 0)
    ]
