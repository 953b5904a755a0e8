"""Tests for the CLI and the Spark session helpers it uses."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from millrace.cli import discover_jobs, build_parser, main
from millrace.session import default_settings, materialize, get_shared_folder
from millrace.sources.topics import Broker
from millrace.streaming.log.live import STREAM_JOBS
from tests.support import data_folder, local, physical_plan, rows


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(discover_jobs())
    assert re.findall(r"^- `(\w+)`", jobs_doc, re.MULTILINE) == list(STREAM_JOBS)


def test_options_are_parsed_to_declared_types():
    parser = build_parser()
    batch_args = parser.parse_args(
        ["rental_fact_load", "--data=in", "--run-date=2024-03-02"]
    )
    assert batch_args.run_date == date(2024, 3, 2)
    stream_args = parser.parse_args(
        ["broker_topic_connect", "--data=in", '--broker={"servers": "host"}']
    )
    assert stream_args.broker == Broker("host")


def test_inbox_load_job_requires_workspace():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["parcel_tracking_load"])


def test_job_writes_output_and_fails_if_it_already_exists(spark, tmp_path):
    query = "SELECT n_name FROM nation WHERE n_nationkey = :key"
    args = ["run_sql", f"--data={data_folder('sf0.001')}", f"--query={query}"]
    args += [
        '--parameters={"key": 3}',
        f"--output={tmp_path}/out",
        "--output-format=json",
    ]
    assert [main(args), main(args)] == [0, 1]
    assert rows(spark.read.json(f"{tmp_path}/out")) == [("NATION_3",)]


def test_job_stores_tables_in_given_workspace(spark, tmp_path):
    path_args = [f"--data={data_folder('sf0.001')}", f"--workspace={tmp_path}"]
    assert (
        main(
            [
                "high_value_bookings",
                *path_args,
                "--database=box_office",
                "--threshold=0",
            ]
        )
        == 0
    )
    files = spark.table("box_office.high_value_bookings").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path):
    assert main(["flight_bookings_transform", f"--data={tmp_path}/missing"]) == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs://cluster/shared/"
    assert get_shared_folder(cluster_session) == "hdfs://cluster/shared"


def test_materialize_checkpoints_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert "Range" not in physical_plan(materialized_df) and rows(materialized_df) == [
        (0,),
        (1,),
        (2,),
    ]
    checkpoint_dir = local(spark.sparkContext.getCheckpointDir())
    assert checkpoint_dir.is_relative_to(local(get_shared_folder(spark))) and any(
        checkpoint_dir.iterdir()
    )


def test_default_settings_are_skipped_if_session_sets_any_of_them(spark):
    session = spark.newSession()
    defaults = {"millrace.a": "1", "millrace.b": "2"}

    def get_conf_values():
        return [session.conf.get(key, None) for key in defaults]

    with default_settings(session, defaults):
        assert get_conf_values() == ["1", "2"]
    session.conf.set("millrace.a", "own")
    with default_settings(session, defaults):
        assert get_conf_values() == ["own", None]
