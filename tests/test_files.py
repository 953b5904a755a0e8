"""Tests for exports, manifests, landing folders, catalog tables and high-water marks."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.files import FileSystemClient
from millrace.operators.skew import HotKeys
from millrace.session import default_settings
from millrace.sinks import exports
from millrace.sinks.manifests import read_manifest_files, reload, unload
from millrace.sources.incremental import INITIAL_WATERMARK, HighWaterMark
from millrace.sources.lines import select_lines_with_metadata, with_line_index
from tests.support import Interrupted, make_df, interrupt, local, physical_plan, rows


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Return synthetic edge-case values that text formats tend to corrupt."""
    rng = random.Random(11)
    texts = [None, "", " ", "null", "\\N", "#", "\ufeff", "x" * 100_000]
    texts += ["".join(rng.choices('a ,"\\\n\r\té😀', k=n % 7)) for n in range(1500)]
    dates = [date(1, 1, 1), date(1582, 10, 20), date(9999, 12, 31), None]
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 123456), None]
    values = [
        (text, n % 3, dates[n % 4], timestamps[n % 2], n / 7, Decimal(n) / 4, texts[-n])
        for n, text in enumerate(texts)
    ]
    schema = "a string, part int, b date, c timestamp_ntz, d double, e decimal(9,2), f string"
    return make_df(spark, schema, [*values, (None,) * 7])


def list_data_files(folder):
    return sorted(local(folder).rglob("part-*"))


@pytest.mark.parametrize("file_format", exports.FORMAT_OPTIONS)
def test_export_round_trip_is_lossless(spark, workspace, odd_rows, file_format):
    folder = workspace.output("copy")
    exports.export(odd_rows, folder, file_format)
    assert rows(
        exports.read_export(spark, folder, odd_rows.schema, file_format)
    ) == rows(odd_rows)


def test_reload_is_lossless_and_reads_only_files_in_manifests(
    spark, workspace, odd_rows
):
    folder = workspace.output("shared")
    unload(odd_rows.withColumn("a", F.expr("IF(part = 1, 'stale', a)")), folder, "part")
    unload(odd_rows.filter("part = 1"), folder, "part", single_file=True)
    listed_paths = [
        f"{folder}/{file}" for (file,) in rows(read_manifest_files(spark, folder))
    ]
    local(listed_paths[0]).with_name("stray.csv").write_text('"stray"\n')
    assert len([file for file in listed_paths if "=1/" in file]) == 1
    assert rows(reload(spark, folder, odd_rows.schema)) == rows(odd_rows)
    local(listed_paths[0]).unlink()
    with pytest.raises(FileNotFoundError):
        reload(spark, folder, odd_rows.schema)


def test_catalog_table_never_drops_columns_silently(spark, workspace):
    database = workspace.database
    wider_df = make_df(spark, "id string, note string", [("b", "new")])
    database.replace("notes", spark.range(1))
    with pytest.raises(ValueError, match="no column note"):
        database.append("notes", wider_df)
    assert rows(database.replace("notes", wider_df)) == [("b", "new")]


def test_line_index_is_correct_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = [
        (name, n)
        for name, size in (("a", 900), ("b", 3), ("c", 40))
        for n in range(size)
    ]
    for name in "abc":
        (tmp_path / name).write_text(
            "".join(f"{n % 50}\n" for file, n in lines if file == name)
        )
    indexed_df = with_line_index(
        select_lines_with_metadata(session.read.text(str(tmp_path))), across_files=True
    )
    expected = [(serial, n, str(n % 50)) for serial, (_, n) in enumerate(lines)]
    assert rows(indexed_df, "serial", "line_index", "body") == expected


def test_partition_overwrite_leaves_other_partitions_untouched(spark, workspace):
    def make_orders(*values):
        return make_df(spark, "amount int, country string, year int", values)

    folder = workspace.output("orders")
    partition_cols = ["country", "year"]
    initial_rows = [
        (1, country, year) for country in ("a/b:c", "d", "e") for year in (1, 2)
    ]
    exports.export(make_orders(*initial_rows), folder, partition_by=partition_cols)
    original_files = list_data_files(f"{folder}/country=d/year=1")

    exports.overwrite_static_partition(
        make_orders((2, "a/b:c", 2)), folder, partition_cols, {"country": "a/b:c"}
    )
    exports.overwrite_static_partition(
        make_orders(), folder, partition_cols, {"country": "e"}
    )
    exports.overwrite_partitions(make_orders((3, "d", 2)), folder, partition_cols)
    stored_df = exports.read_export(spark, folder, make_orders().schema)
    assert rows(stored_df) == [(1, "d", 1), (2, "a/b:c", 2), (3, "d", 2)]
    assert list_data_files(f"{folder}/country=d/year=1") == original_files


@pytest.mark.parametrize("options, files", [({}, 1), ({"files": 3}, 3)])
def test_report_is_sorted_and_defaults_to_single_file(spark, workspace, options, files):
    exports.write_report(
        spark.range(100), workspace.output("report"), [F.desc("id")], **options
    )
    contents = [
        file.read_text().split() for file in list_data_files(workspace.output("report"))
    ]
    assert [lines[0] for lines in contents] == ["id"] * files
    assert [int(line) for lines in contents for line in lines[1:]] == list(
        range(99, -1, -1)
    )


def test_single_file_write_task_does_not_sort(spark, workspace, monkeypatch):
    plans, original_export = [], exports.export

    def spy_export(df, *args):
        plans.append(physical_plan(df))
        original_export(df, *args)

    monkeypatch.setattr(exports, "export", spy_export)
    unsorted_df = spark.range(1000).select(F.expr("id * 7 % 1000 AS id"))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exports.write_report(unsorted_df, workspace.output("report"), ["id"])
    (file,) = list_data_files(workspace.output("report"))
    assert file.read_text().split() == ["id", *map(str, range(1000))]
    assert "Coalesce 1" in plans[0] and "Sort" not in plans[0]


def test_export_respects_max_file_size_with_wide_rows(spark, workspace):
    padding = F.concat(
        *(F.sha2(F.expr(f"string(id * 9 + {n})"), 512) for n in range(9))
    )
    ids_df = spark.range(0, 400, numPartitions=2)
    wide_df = ids_df.select(padding.alias("text"), F.expr("id % 2 AS half"))
    stored_df = exports.export_with_max_file_size(
        wide_df, workspace.output("wide"), ["half"], 40_000
    )
    assert (
        max(file.stat().st_size for file in list_data_files(workspace.output("wide")))
        <= 40_000
    )
    assert rows(stored_df) == rows(wide_df)


def test_export_splits_only_oversized_files(spark, workspace):
    padding = F.concat(
        *(F.sha2(F.expr(f"string(id * 9 + {n})"), 512) for n in range(9))
    )
    ids_df = spark.range(0, 400, numPartitions=1).withColumn("half", F.expr("id % 2"))
    mixed_df = ids_df.withColumn("text", F.when(F.col("half") == 1, padding))
    stored_df = exports.export_with_max_file_size(
        mixed_df, workspace.output("mixed"), ["half"], 40_000
    )
    narrow_files, wide_files = (
        list_data_files(workspace.output(f"mixed/half={half}")) for half in (0, 1)
    )
    assert len(narrow_files) == 1 < len(wide_files) and rows(stored_df) == rows(
        mixed_df
    )


def test_interrupted_archiving_resumes_without_reloading(workspace, monkeypatch):
    landing = workspace.landing("feed")
    batch_sizes = []
    original_move = FileSystemClient.move
    names = [f"file-{n:03d}" for n in range(100)]
    for name in names:
        (local(landing.inbox) / name).write_text(name)

    def failing_move(fs, source, destination):
        (interrupt if source.endswith(names[50]) else original_move)(
            fs, source, destination
        )

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(FileSystemClient, "move", failing_move)
        landing.load_arrivals(lambda paths, run: batch_sizes.append(len(paths)))
    landing.load_arrivals(interrupt)
    archived_files = local(landing.root).glob("archive/*/*")
    assert sorted(file.read_text() for file in archived_files) == names
    assert batch_sizes == [100] and landing.waiting() == []


def test_interrupted_load_is_retried_before_newer_files(workspace):
    landing, loads = workspace.landing("feed"), []
    (local(landing.inbox) / "first").write_text("1")
    with pytest.raises(Interrupted):
        landing.load_arrivals(interrupt)

    def record_load(paths, run):
        loads.append(([local(path).read_text() for path in paths], run.number))

    (local(landing.inbox) / "second").write_text("2")
    landing.load_arrivals(record_load)
    (local(landing.inbox) / "second").write_text("3")
    landing.load_arrivals(record_load)
    landing.load_arrivals(record_load)
    contents, run_numbers = zip(*loads)
    assert contents == (["1"], ["2"], ["3"]) and list(run_numbers) == sorted(
        set(run_numbers)
    )
    archived_files = local(landing.root).glob("archive/*/*")
    assert sorted(file.read_text() for file in archived_files) == ["1", "2", "3"]
    assert landing.waiting() == []


def test_watermark_advances_only_after_publishing(spark, workspace):
    batch_hours = [(1, 5), (1, None), (2, 4), (3, 5), (3, 7), (4, 6), (4, 8)]
    writes = [
        (batch, hour and datetime(2024, 3, 1, hour)) for batch, hour in batch_hours
    ]
    source_df = make_df(spark, "batch int, at timestamp_ntz", writes)
    published = []
    watermark = HighWaterMark(spark, workspace.path("mark"), "at", "batch")

    def publish(changes_df):
        published.extend(
            rows(changes_df.select("run_no", F.hour("mark_before"), F.hour("at")))
        )

    with pytest.raises(Interrupted):
        watermark.extract(source_df.filter("batch <= 3"), interrupt)
    assert watermark.value() == INITIAL_WATERMARK
    watermark.extract(source_df, publish)
    watermark.extract(source_df, publish)
    assert published == [(1, 0, 5), (3, 5, 7), (4, 7, 8)]
    assert watermark.value() == datetime(2024, 3, 1, 8)
