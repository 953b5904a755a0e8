"""Incremental load tracking: which deliveries a table still has to load.

A delivery is one day or numbered batch of an append-only source. A table records each delivery's
row count at load time. A day with no files is therefore never marked as loaded, and a day that
receives another file becomes pending again, no matter how late the file arrives.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from millrace.warehouse.snapshots import Run

Delivery = date | int

_WRITER_PREFIX = "delivery "


class LateDeliveryError(ValueError):
    """Raised when late-arriving rows can no longer be loaded in the correct order."""


@dataclass(frozen=True)
class Backlog:
    """Row counts per delivery, both current (``sizes``) and as of the last load (``loaded``)."""

    sizes: Mapping[Delivery, int]
    loaded: Mapping[Delivery, int]

    @classmethod
    def of(
        cls,
        runs: Mapping[str, int],
        sizes: Mapping[Delivery, int],
        predicate: Callable[[Delivery], bool] | None = None,
    ) -> Self:
        """Build a backlog from ``runs`` for loaded deliveries and any that match ``predicate``."""
        loaded = {
            _parse_delivery(writer.removeprefix(_WRITER_PREFIX)): size
            for writer, size in runs.items()
            if writer.startswith(_WRITER_PREFIX)
        }
        included = (
            delivery
            for delivery in sizes
            if predicate is None or predicate(delivery) or delivery in loaded
        )
        return cls({delivery: sizes[delivery] for delivery in included}, loaded)

    @property
    def due(self) -> list[Delivery]:
        """The pending deliveries (new, or with additional rows), in ascending order."""
        return sorted(
            delivery
            for delivery, size in self.sizes.items()
            if size > self.loaded.get(delivery, 0)
        )

    @property
    def has_grown(self) -> bool:
        """Whether any previously loaded delivery has new rows."""
        return any(delivery in self.loaded for delivery in self.due)

    @property
    def is_in_order(self) -> bool:
        """Whether all pending deliveries come after all loaded deliveries."""
        return not (self.due and self.loaded) or self.due[0] > max(self.loaded)

    def runs(self, deliveries: Iterable[Delivery] | None = None) -> list[Run]:
        """Return the runs that mark ``deliveries`` (by default, all pending ones) as loaded."""
        return [
            Run(f"{_WRITER_PREFIX}{delivery}", self.sizes[delivery])
            for delivery in deliveries or self.due
        ]

    def to_redo(self, since: Delivery | None = None) -> list[Delivery]:
        """Return the deliveries to reprocess: all of them, or those from ``since`` onward.

        Raises ``LateDeliveryError`` if any of them now has fewer rows than were loaded.
        """
        all_deliveries = {*self.sizes, *self.loaded}
        to_reprocess = sorted(
            delivery
            for delivery in all_deliveries
            if since is None or delivery >= since
        )
        for delivery in to_reprocess:
            if self.sizes.get(delivery, 0) < self.loaded.get(delivery, 0):
                raise LateDeliveryError(
                    f"{delivery} has to be loaded again, but rows of it are gone"
                )
        return to_reprocess


def _parse_delivery(name: str) -> Delivery:
    return date.fromisoformat(name) if name.count("-") == 2 else int(name)
