"""Cover trees, and their dual traversal for the largest inner products (Curtin and Ram, 2014)."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from millrace.llm.search.vectors import ROUNDING_TOLERANCE, TopKHits

# The covering radius shrinks by at least this factor from a node to its children.
BASE = 1.15
# A query leaf first meets this many candidates, the most promising, and then ever more.
FIRST_CANDIDATES, GROWTH = 256, 8


class CoverTree(NamedTuple):
    """Vectors in tree order, and one entry per node, the root first.

    A node covers ``size`` rows from ``first`` on, all within ``radius`` of the row ``centre``. Its
    ``children`` nodes start at ``first_child``. One of them has the same centre, and their centres
    are further apart than ``radius / BASE``, which also bounds their own radii.
    """

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    first: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> Self:
        """Split nodes until they are small or hold only equal vectors. Leaves are in id order."""
        real = vectors.astype(np.float64)
        order = np.argsort(ids, kind="stable")
        norms = np.linalg.norm(real, axis=1)
        spans, nodes = [(order[0], 0, len(ids))], []
        for centre, first, size in spans:
            rows = order[first : first + size]
            around = real[rows] - real[centre]
            radius = np.sqrt(np.einsum("ij,ij->i", around, around).max())
            first_child = len(spans)
            if size > leaf_size and radius > 0:
                chosen, nearest = farthest_first_traversal(around, radius / BASE)
                sizes = np.bincount(nearest)
                spans += zip(
                    [centre, *rows[chosen]], first + lengths_to_offsets(sizes), sizes
                )
                rows[:] = rows[np.argsort(nearest, kind="stable")]
            children = len(spans) - first_child
            nodes.append(
                (centre, radius, norms[rows].max(), first, size, first_child, children)
            )
        centres, *columns = map(np.array, zip(*nodes))
        return cls(ids[order], vectors[order], np.argsort(order)[centres], *columns)

    @staticmethod
    def sql_type(component: str) -> str:
        """The type of a column of trees whose vectors have the given component type."""
        kinds = {"vectors": component, "radius": "double", "longest": "double"}
        fields = (
            f"{name}: array<{kinds.get(name, 'long')}>" for name in CoverTree._fields
        )
        return f"struct<{', '.join(fields)}>"

    def as_column(self) -> pa.StructArray:
        """A column that holds just this tree."""
        lists = [to_list_array(values.ravel(), [values.size]) for values in self]
        return pa.StructArray.from_arrays(lists, self._fields)

    @classmethod
    def from_value(cls, value: pa.StructScalar) -> Self:
        """The tree in one row of such a column."""
        ids, vectors, *nodes = (value[name].values.to_numpy() for name in cls._fields)
        return cls(ids, vectors.reshape(len(ids), -1), *nodes)

    def ball(self, nodes: int | np.ndarray) -> "Ball":
        """What bounds the vectors of one node, or of each of several."""
        centres = self.vectors[self.centre[nodes]].astype(np.float64)
        return Ball(centres, self.radius[nodes], self.longest[nodes])


class Ball(NamedTuple):
    """Vectors within ``radius`` of ``centre`` and no longer than ``longest``; or several such."""

    centre: np.ndarray
    radius: np.ndarray
    longest: np.ndarray

    def best_scores(self, others: Self) -> np.ndarray:
        """For each of the other balls, a bound on its vectors' inner products with this one's."""
        own = np.linalg.norm(self.centre)
        theirs = np.linalg.norm(others.centre, axis=1)
        spread = (
            own * others.radius + theirs * self.radius + self.radius * others.radius
        )
        bounds = np.minimum(
            others.centre @ self.centre + spread, self.longest * others.longest
        )
        return bounds + ROUNDING_TOLERANCE * (own + self.radius) * (
            theirs + others.radius
        )


def farthest_first_traversal(
    points: np.ndarray, reach: float, most: float = np.inf
) -> tuple[list[int], np.ndarray]:
    """Starting from the origin, add the farthest point as a centre until all are within ``reach``.

    Returns the added rows, at ``most`` so many, and each point's centre, where the origin is 0.
    """
    squares = np.einsum("ij,ij->i", points, points)
    gaps = squares.copy()
    nearest = np.zeros(len(points), np.int64)
    chosen = []
    while gaps[row := int(gaps.argmax())] > reach**2 and len(chosen) < most:
        chosen.append(row)
        to_new = squares + squares[row] - 2 * (points @ points[row])
        to_new[row] = 0
        nearest[to_new < gaps] = len(chosen)
        np.minimum(gaps, to_new, out=gaps)
    return chosen, nearest


def dual_tree_search(
    queries: CoverTree, data: CoverTree, k: int, floors=-np.inf
) -> TopKHits:
    """Walk both trees together. ``floors`` are the queries' k-th best scores from elsewhere.

    A query node carries the data nodes that are still open to it. A pair is dropped when the
    covering radii show that it can't reach the worst k-th score among the node's queries, and
    otherwise the wider of the two nodes is split.
    """
    best = TopKHits(queries.ids, queries.vectors, k, floors)
    pending = [(0, np.zeros(1, np.int64))]
    while pending:
        node, cover = pending.pop()
        rows = slice(queries.first[node], queries.first[node] + queries.size[node])
        children = queries.first_child[node] + np.arange(queries.children[node])
        narrowest = queries.radius[node] if len(children) else 0
        cover, bounds = _refine_cover_set(
            queries.ball(node), data, cover, best.floors[rows].min(), narrowest
        )
        if not len(children):
            _score_leaves(best, rows, data, cover, bounds)
        elif len(cover):
            pending += [(child, cover) for child in children]
    return best


def _refine_cover_set(
    group: Ball, data: CoverTree, cover: np.ndarray, floor: float, narrowest: float
) -> tuple[np.ndarray, np.ndarray]:
    """Prune data nodes and split those wider than ``narrowest``. Returns the rest, with bounds."""
    settled = []
    while len(cover):
        bounds = group.best_scores(data.ball(cover))
        cover = cover[bounds >= floor]
        bounds = bounds[bounds >= floor]
        is_wide = (data.children[cover] > 0) & (data.radius[cover] > narrowest)
        settled.append((cover[~is_wide], bounds[~is_wide]))
        cover = concat_ranges(
            data.first_child[cover[is_wide]], data.children[cover[is_wide]]
        )
    return tuple(map(np.concatenate, zip(*settled)))


def _score_leaves(
    best: TopKHits,
    queries: slice,
    data: CoverTree,
    leaves: np.ndarray,
    bounds: np.ndarray,
) -> None:
    """Score the leaves in the order of their bounds, pruning again as the floors rise."""
    order = np.argsort(-bounds)
    wanted = FIRST_CANDIDATES
    while len(order := order[bounds[order] >= best.floors[queries].min()]):
        taken = 1 + np.searchsorted(np.cumsum(data.size[leaves[order]]), wanted)
        rows = concat_ranges(
            data.first[leaves[order[:taken]]], data.size[leaves[order[:taken]]]
        )
        best.offer(queries, data.ids[rows], data.vectors[rows])
        order, wanted = order[taken:], wanted * GROWTH
