"""Tests for versioned tables, SQL-style statements, change feeds and materialized aggregates."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from millrace.files import BatchFolder, Journal
from millrace.operators.merge import (
    DELETED_COLUMN,
    MergeRule,
    DuplicateKeyError,
    new,
    stored,
)
from millrace.streaming.runner import Streams
from millrace.warehouse.change_feed import ChangeFeed
from millrace.warehouse.progress import LateDeliveryError
from millrace.warehouse.snapshots import Run
from millrace.warehouse.statements import (
    alter,
    copy_into,
    delete,
    insert,
    insert_values,
    truncate,
    update,
)
from millrace.warehouse.summaries import MaterializedSums
from tests.support import day, make_df, physical_plan, rows


@pytest.fixture
def table(workspace):
    return workspace.table("stock", ["key"])


@pytest.fixture
def pairs(spark):
    return lambda *values: make_df(spark, "key string, value int", values)


@pytest.fixture
def changes(spark):
    return lambda *values: make_df(
        spark, f"key string, value int, {DELETED_COLUMN} boolean", values
    )


def test_time_travel_by_version_and_timestamp(table, pairs):
    table.overwrite(pairs(("a", 1)))
    table.append(pairs(("b", 2)))
    table.merge(pairs(("a", None), (None, 3)))
    table.overwrite(pairs())
    expected_by_version = [
        [("a", 1)],
        [("a", 1), ("b", 2)],
        [("a", None), ("b", 2), (None, 3)],
        [],
    ]

    history = rows(table.history())
    assert [entry[2] for entry in history] == [
        "overwrite",
        "append",
        "merge",
        "overwrite",
    ]
    for (version, committed_at, _), expected in zip(
        history, expected_by_version, strict=True
    ):
        assert (
            rows(table.read(version))
            == rows(table.read(as_of=committed_at))
            == expected
        )
    assert rows(table.read(as_of=datetime(2000, 1, 1))) == []


def test_merge_keys_are_persisted_and_validated(workspace, table, pairs):
    table.merge(pairs(("a", 1)))
    workspace.table("stock").merge(pairs(("a", 2)))
    assert rows(workspace.table("stock").read()) == [("a", 2)]
    with pytest.raises(ValueError):
        workspace.table("stock", ["value"])
    with pytest.raises(ValueError):
        workspace.table("keyless").merge(pairs())


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("write", ["overwrite", "append", "merge"])
def test_failed_write_leaves_table_unchanged(spark, table, pairs, write):
    table.overwrite(pairs(("a", 1)))
    failing_df = spark.range(9).selectExpr(
        "string(id) AS key", "int(1 / (id - 8)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        getattr(table, write)(failing_df)
    table.append(pairs(("b", 2)))
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_append_is_idempotent_per_run(table, pairs):
    for run_number in (1, 1, 2, 1):
        table.append(pairs(("a", run_number)), Run("loader", run_number))
    assert rows(table.read()) == [("a", 1), ("a", 2)]
    with pytest.raises(ValueError):
        table.append(pairs(), Run("loader", 2), Run("other"))


def test_backlog_includes_deliveries_with_unloaded_rows(table, pairs):
    table.append(
        pairs(), *table.backlog({day(2): 5, day(3): 1}, lambda dt: dt == day(2)).runs()
    )
    later, earlier = (
        table.backlog({day(2): 5, day(other_day): 1}) for other_day in (3, 1)
    )
    assert (later.due, later.is_in_order, later.has_grown) == ([day(3)], True, False)
    assert (earlier.due, earlier.is_in_order, earlier.has_grown) == (
        [day(1)],
        False,
        False,
    )
    grown = table.backlog({day(2): 6}, lambda dt: dt == day(9))
    assert (grown.due, grown.is_in_order, grown.has_grown) == ([day(2)], False, True)
    with pytest.raises(LateDeliveryError):
        table.backlog({day(1): 1}).to_redo()


def test_journal_rejects_conflicting_write(spark, workspace):
    Journal(spark, workspace.path("journal")).append({"writer": 1}, 0)
    with pytest.raises(FileExistsError):
        Journal(spark, workspace.path("journal")).append({"writer": 2}, 0)


def test_merges_match_reference_dict_and_read_as_single_scan(table, changes):
    rng, state = random.Random(10), dict.fromkeys("abc", 0)
    table.overwrite(changes(*((key, 0, False) for key in state)).drop(DELETED_COLUMN))
    for batch_id in range(6):
        batch = [
            (key, batch_id, rng.random() < 0.4)
            for key in rng.sample([*"abcde", None], 3)
        ]
        table.merge(changes(*batch))
        state |= {key: None if deleted else value for key, value, deleted in batch}
        assert set(rows(table.read())) == {
            item for item in state.items() if item[1] is not None
        }
    plan = physical_plan(table.read(3))
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Filter " not in plan
    )


def test_merge_rewrites_only_affected_buckets_or_partitions(workspace, table, pairs):
    partitioned_table = workspace.table("by_value", ["key"], ["value"])
    for target, num_dirs in ((table, table.buckets), (partitioned_table, 5)):
        target.merge(pairs(*((str(n), n % 5) for n in range(100))))
        target.merge(pairs(("7", 2)))
        latest = target.snapshot()
        assert (len(latest.folders), len(latest.replaced), len(latest.written)) == (
            num_dirs,
            1,
            1,
        )
        assert target.read().count() == 100


def test_merge_supports_partial_and_conditional_updates(spark, workspace):
    def make_batch(*values):
        return make_df(spark, "key int, a int, b int", values)

    table = workspace.table("triples", ["key"])
    table.merge(make_batch((1, 1, 1), (2, 5, 5), (3, None, 1)))
    table.merge(make_batch((1, 2, 9), (4, 4, 9)).drop("b"))
    assert rows(table.read()) == [(1, 2, 1), (2, 5, 5), (3, None, 1), (4, 4, None)]
    rule = MergeRule(update=["b"], when=new("a") > stored("a"))
    table.merge(make_batch((1, 3, None), (2, 3, 7), (3, 3, 7), (5, 3, 7)), rule=rule)
    assert rows(table.read()) == [
        (1, 2, None),
        (2, 5, 5),
        (3, None, 1),
        (4, 4, None),
        (5, 3, 7),
    ]


@pytest.mark.parametrize("key", ["a", "new", None])
def test_merge_rejects_duplicate_keys_without_committing(table, pairs, key):
    table.merge(pairs(("a", 1)))
    with pytest.raises(DuplicateKeyError):
        table.merge(pairs(("b", 2), (key, 3), (key, 3)))
    assert (table.snapshot().version, rows(table.read())) == (0, [("a", 1)])


def test_non_unique_merge_replaces_all_matching_rows_and_keeps_null_keys(
    workspace, pairs
):
    table = workspace.table("parcels", ["key"], unique=False)
    table.overwrite(pairs(("a", 0), ("a", 0), ("c", 0), (None, 0)))
    table.merge(pairs(("a", 1), ("b", 1), (None, 1)))
    table.merge(pairs(("b", 2), ("b", 2), (None, 2)))
    expected = [("a", 1), ("b", 2), ("b", 2), ("c", 0), (None, 0), (None, 1), (None, 2)]
    assert rows(table.read()) == expected


def test_partition_overwrite_handles_special_and_null_values(workspace, pairs):
    table = workspace.table("by_key", partition_by=["key"])
    table.overwrite(pairs(("", 1), ("007", 1), ("a/b=c %", 1), (None, 1)))
    table.overwrite_partitions(pairs(("a/b=c %", 2), (None, 2)))
    assert rows(table.read()) == [("", 1), ("007", 1), ("a/b=c %", 2), (None, 2)]


def test_append_by_name_and_alter_evolve_schema(spark, table, pairs):
    table.append(pairs(("a", 1)))
    table.append(make_df(spark, "note string, KEY string", [("new", "b")]))
    assert rows(table.read()) == [("a", 1, None), ("b", None, "new")]
    assert table.read(0).columns == ["key", "value"]

    alter(
        table, {"seen": "date"}, {"note": "remark"}, {"value": "bigint"}, drop=["key"]
    )
    assert table.read().dtypes == [
        ("value", "bigint"),
        ("remark", "string"),
        ("seen", "date"),
    ]
    assert rows(table.read()) == [(1, None, None), (None, "new", None)]


def test_statements_follow_sql_null_semantics(table, pairs):
    table.create(pairs().schema)
    insert(
        table,
        [pairs(("a", 1), ("b", None)), pairs(("c", 0)).drop("value")],
        {"value": 5},
    )
    update(table, {"value": F.col("value") * 2}, where=F.col("value") > 1)
    assert rows(table.read()) == [("a", 1), ("b", None), ("c", 10)]
    delete(table, F.col("value") < 5)
    assert rows(table.read()) == [("b", None), ("c", 10)]

    with pytest.raises(ValueError):
        insert(table, [pairs().withColumn("unknown", F.lit(1))])
    with pytest.raises(ValueError):
        update(table, {"key": F.lit("z")})


def test_copy_into_is_idempotent(spark, workspace, table, pairs):
    stage = BatchFolder(spark, workspace.path("stage"))
    for batch_id, batch_df in enumerate(
        [pairs(("a", 1)), pairs(("b", 2)).toDF("KEY", "Value")]
    ):
        stage.add(batch_df, batch_id)
        copy_into(table, stage)
        copy_into(table, stage)
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_change_feed_is_idempotent_and_streamable(workspace, table, changes):
    feed = ChangeFeed(table, workspace.path("feed"), net=True)
    table.merge(changes(("a", 1, False), ("b", 1, False), ("ghost", 1, True)))
    feed.capture()
    table.merge(changes(("a", None, False), ("b", 1, False)))
    table.merge(changes(("b", 9, True)))
    feed.capture()
    feed.capture()

    columns = ["commit_version", "key", "change_type", "value"]
    expected = [
        (0, "a", "insert", 1),
        (0, "b", "insert", 1),
        (1, "a", "update_postimage", None),
        (1, "a", "update_preimage", 1),
        (2, "b", "delete", 1),
    ]
    assert rows(feed.read(), *columns) == expected
    commits_df = feed.read().select("commit_version", "commit_time").distinct()
    assert rows(commits_df) == rows(table.history(), "version", "committed_at")
    sink_df = Streams.catching_up(workspace).run(
        lambda runner: runner.append("copy", feed.stream())
    )
    assert rows(sink_df, *columns) == expected


def test_change_feed_captures_all_statement_types(workspace, table, pairs):
    table.create(pairs().schema)
    insert_values(table, pairs(("a", 1), ("b", 3)).toDF("value", "key"))
    insert_values(table, pairs(("c", 0)).select("key"), ["key"], {"value": 7})
    with pytest.raises(ValueError, match="2 values"):
        insert_values(table, pairs(("d", 0)), ["key"])
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        update(table, {"value": 1 / (F.col("value") - 7)})
    update(table, {"value": F.lit(3)})
    delete(table, F.col("key") > "a")
    table.overwrite(pairs(("a", 3)))
    truncate(table)

    feed = ChangeFeed(table, workspace.path("feed"), net=True)
    feed.capture()
    assert rows(feed.read(), "commit_version", "key", "change_type", "value") == [
        (0, "a", "insert", 1),
        (0, "b", "insert", 3),
        (1, "c", "insert", 7),
        (2, "a", "update_postimage", 3),
        (2, "a", "update_preimage", 1),
        (2, "c", "update_postimage", 3),
        (2, "c", "update_preimage", 7),
        (3, "b", "delete", 3),
        (3, "c", "delete", 3),
        (4, "a", "delete", 3),
        (4, "a", "insert", 3),
        (5, "a", "delete", 3),
    ]
    assert rows(table.read()) == []


def test_non_unique_merge_is_captured_as_deletes_and_inserts(workspace, pairs):
    table = workspace.table("parcels", ["key"], unique=False)
    table.append(pairs(("a", 0), ("a", 0), ("b", 0)))
    table.merge(pairs(("a", 0)))
    feed = ChangeFeed(table, workspace.path("feed"))
    feed.capture()
    merge_changes = rows(feed.read().filter("commit_version = 1"), "key", "change_type")
    assert merge_changes == [("a", "delete"), ("a", "delete"), ("a", "insert")]


def test_materialized_sums_update_only_on_refresh(workspace, table, pairs):
    source = workspace.table("sales")
    summary = MaterializedSums(source, table, {"total": "value"})

    def refresh_and_read():
        summary.refresh()
        summary.publish(workspace.database, "totals")
        return rows(workspace.database.read("totals"))

    source.append(pairs(("a", 1), (None, None)))
    assert refresh_and_read() == [("a", 1), (None, None)]
    source.append(pairs(("a", 2)))
    source.append(pairs((None, 4)))
    assert rows(workspace.database.read("totals")) == [("a", 1), (None, None)]
    assert refresh_and_read() == refresh_and_read() == [("a", 3), (None, 4)]
    source.overwrite(pairs(("b", 1)))
    assert refresh_and_read() == [("b", 1)]
