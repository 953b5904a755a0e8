"""Parcel tracking: stage incoming files, merge them into the target table, and archive them."""

from pyspark.sql import DataFrame

from millrace.sources.feeds import Feed
from millrace.sources.fields import BIGINT, DATE, TEXT, TIME
from millrace.sources.landing import read_files
from millrace.warehouse.snapshots import Run
from millrace.warehouse.versioned import VersionedTable
from millrace.workspace import Workspace

TRACKING = Feed(
    "tracking",
    "csv",
    {
        "order_num": BIGINT,
        "tracking_num": TEXT,
        "received_date": DATE,
        "deliver_date": DATE,
        "status": TEXT,
        "address": TEXT,
        "last_update": TIME,
    },
)


def load_tracking_arrivals(
    workspace: Workspace, feed: Feed = TRACKING
) -> VersionedTable:
    """Load any pending files and return the target table, creating it if it doesn't exist."""
    staging_table = workspace.table("parcel_stage")
    target = workspace.table("parcels", ["tracking_num"], unique=False)
    target.create(feed.schema)

    def stage_and_merge(files: list[str], run: Run) -> None:
        staging_table.overwrite(read_files(workspace.spark, files, feed), run)
        target.merge(staging_table.read(), run)

    workspace.landing(feed.name).load_arrivals(stage_and_merge)
    return target


def parcel_tracking_load(workspace: Workspace, feed: Feed = TRACKING) -> DataFrame:
    """Stage the files in the tracking inbox, merge them by tracking number, and archive them.

    A parcel's rows are replaced by all its records in the latest load, regardless of update time.
    Records with a null tracking number are always inserted. Returns the target table.
    """
    return load_tracking_arrivals(workspace, feed).read()
