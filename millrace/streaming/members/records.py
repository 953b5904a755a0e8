"""Streaming jobs that filter member records by age and clean them for the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import first_matching_label
from millrace.functions.text import title_case
from millrace.functions.times import EPOCH, timestamp_ntz_lit
from millrace.sources.fields import BOOLEAN, DATE, DOUBLE, INT, TEXT, TIME
from millrace.sources.topics import Topic
from millrace.streaming.jobs import consumes
from millrace.streaming.rejects import divert_rejects, with_reject_reason
from millrace.streaming.runner import DEFAULT_INTERVAL, ResultFn, Streams
from millrace.workspace import Workspace

MEMBERS = Topic(
    "members",
    {
        "row_key": TEXT,
        "name": TEXT,
        "age": INT,
        "email": TEXT,
        "join_date": DATE,
        "last_login": TIME,
        "loyalty_points": INT,
        "account_balance": DOUBLE,
        "is_active": BOOLEAN,
        "inserted_at": TIME,
        "updated_at": TIME,
    },
)

AGE_LIMIT = 25
PLATINUM_POINTS = 500


def clean_members(members: DataFrame) -> DataFrame:
    """Fill nulls with defaults, normalise case, and derive loyalty status and account age.

    Uses the message's arrival time instead of the current time, so reprocessing is deterministic.
    """
    defaults = {
        **dict.fromkeys(["row_key", "name", "email"], F.lit("")),
        **dict.fromkeys(["age", "loyalty_points", "account_balance"], F.lit(0)),
        **dict.fromkeys(["last_login", "updated_at"], timestamp_ntz_lit(EPOCH)),
        "is_active": F.lit(False),
        "inserted_at": F.col("arrived_at"),
    }
    filled_df = members.withColumns(
        {name: F.coalesce(name, defaults[name]) for name in defaults}
    )
    loyalty_rules = {"Platinum": F.col("loyalty_points") > PLATINUM_POINTS}
    derived_cols = {
        "name": title_case(F.col("name")),
        "email": F.lower("email"),
        "loyalty_status": first_matching_label(loyalty_rules, "Standard"),
        "account_age_days": F.zeroifnull(
            F.datediff(F.to_date("arrived_at"), "join_date")
        ),
    }
    return filled_df.withColumns(derived_cols).drop("arrived_at")


@consumes(MEMBERS)
def member_age_filter(messages: DataFrame, streams: Streams) -> ResultFn:
    """Append members older than ``AGE_LIMIT`` to the ``older_members`` sink."""
    members = (
        MEMBERS.only("row_key", "name", "age").records(messages).drop("arrived_at")
    )
    return streams.append("older_members", members.filter(F.col("age") > AGE_LIMIT))


@consumes(MEMBERS)
def member_cleaning(messages: DataFrame, streams: Streams) -> ResultFn:
    """Append cleaned records to the ``members`` sink and quarantine malformed messages."""
    valid_df = divert_rejects(
        streams, "members", with_reject_reason(MEMBERS.parse(messages), {})
    )
    return streams.append("members", clean_members(valid_df))


def member_age_filter_stream(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    follow: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> DataFrame:
    """Stream members older than 25 to downstream consumers.

    Members with a null age are excluded. The job processes the available messages and stops, or
    triggers every ``interval`` if ``follow`` is set. Returns the emitted records.
    """
    return member_age_filter.backfill(
        spark, data_dir, workspace, interval if follow else None
    )


def member_cleaning_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Clean streamed member records and append them to the warehouse's member table.

    Nulls are filled with defaults, names are title-cased and emails lower-cased. Members with over
    500 points get 'Platinum' status. Malformed messages are quarantined. Returns the table.
    """
    return member_cleaning.backfill(spark, data_dir, workspace)
