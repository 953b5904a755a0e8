"""Incremental extraction of changed rows using a high-water mark."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import Journal
from millrace.functions.lookups import map_lookup
from millrace.functions.times import timestamp_ntz_lit

INITIAL_WATERMARK = datetime(1900, 1, 1)

PublishFn = Callable[[DataFrame], None]


class HighWaterMark:
    """Tracks the maximum ``changed_at`` extracted from a source, persisted under ``path``.

    The source grows in batches, numbered by the column that ``batch`` names. Each batch gets one
    extraction run, which sees that batch and all earlier ones.
    """

    def __init__(self, spark: SparkSession, path: str, changed_at: str, batch: str):
        self.changed_at = changed_at
        self.batch = batch
        self._journal = Journal(spark, path)

    def value(self) -> datetime:
        """Return the stored watermark, or ``INITIAL_WATERMARK`` if there is none."""
        return datetime.fromisoformat(self._state()["mark"])

    def extract(self, source_df: DataFrame, publish: PublishFn) -> None:
        """Process all pending runs in one pass: publish their rows, then advance the watermark.

        Each row is tagged with its ``run_no`` and that run's ``mark_before``. Watermark ranges are
        journaled before publishing and replayed unchanged after a failure, so ``publish`` can stay
        idempotent by deduplicating on the run number.
        """
        self._finish(source_df, publish)
        if runs := self._due_runs(source_df):
            self._journal.append({**self._state(), "planned": runs})
            self._finish(source_df, publish)

    def _state(self) -> dict:
        return self._journal.latest() or {
            "run": None,
            "mark": INITIAL_WATERMARK.isoformat(),
            "planned": [],
        }

    def _due_runs(self, source_df: DataFrame) -> list[dict]:
        last_run, runs = self._state()["run"], []
        lower_bound = upper_bound = self.value()
        batch_max_df = source_df.groupBy(self.batch).agg(F.max(self.changed_at))
        for batch_no, max_changed_at in sorted(batch_max_df.collect()):
            upper_bound = max(upper_bound, max_changed_at or upper_bound)
            if last_run is None or batch_no > last_run:
                runs.append(
                    {
                        "run": batch_no,
                        "mark": lower_bound.isoformat(),
                        "goal": upper_bound.isoformat(),
                    }
                )
                lower_bound = upper_bound
        return runs

    def _finish(self, source_df: DataFrame, publish: PublishFn) -> None:
        runs = self._state()["planned"]
        if not runs:
            return
        changed_at = F.col(self.changed_at)
        run_no = F.greatest(self.batch, F.lit(runs[0]["run"]))
        lower_bound, upper_bound = (
            map_lookup(
                run_no,
                {run["run"]: F.lit(run[bound]).cast("timestamp_ntz") for run in runs},
            )
            for bound in ("mark", "goal")
        )
        # The first filter is logically redundant, but only it can be pushed down to the scan.
        recent_df = source_df.filter(changed_at > timestamp_ntz_lit(self.value()))
        changed_df = recent_df.filter(
            (changed_at > lower_bound) & (changed_at <= upper_bound)
        )
        publish(changed_df.withColumns({"run_no": run_no, "mark_before": lower_bound}))
        self._journal.append(
            {"run": runs[-1]["run"], "mark": runs[-1]["goal"], "planned": []}
        )
