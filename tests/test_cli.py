"""Tests for the command-line interface."""

from functools import partial

import pytest

from rotorlens import cli
from rotorlens.operators.feeds import ALERTS
from rotorlens.plans.catalog import discover_queries
from rotorlens.schemas import MEASUREMENTS, SIGNAL_MESSAGES
from rotorlens.sources.message_log import MessageLog
from rotorlens.sources.tables import Tables
from tests.building import HOT_TURBINE_ID, at, make_df, message
from tests.comparing import rows
from tests.side_by_side import start_concurrent_cases


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


def live(folder, name="run"):
    return (
        "--source",
        folder / "log",
        "--sink",
        folder / name / "sink",
        "--progress",
        folder / name / "progress",
    )


def test_list_shows_every_query_with_description(run, capsys):
    assert run("list") == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in entries] == list(discover_queries())


def test_feeds_from_valid_log_pass_acceptance_checks(spark, run, awkward_dir, tmp_path):
    values = {
        **dict.fromkeys(MEASUREMENTS, 50.0),
        "timestamp": at(0).isoformat(),
        "status": "fault",
    }
    bodies = [
        {"turbine_id": name, "farm_id": name, **values}
        for name in (HOT_TURBINE_ID, "second", "third")
    ]
    messages = [
        message(0, 0, body, partition_id) for partition_id, body in enumerate(bodies)
    ]
    MessageLog(spark, tmp_path / "log").append(
        make_df(spark, SIGNAL_MESSAGES, messages), close=True
    )
    assert run("verify", "turbine-signals", tmp_path / "log") == 0
    assert run("feeds", *live(tmp_path)) == 0
    for topic in ("condition-monitoring", "power-grid", "alerts"):
        assert (
            run("verify", topic, tmp_path / "run/sink" / topic, "--data", awkward_dir)
            == 0
        )


def is_second_turbine(turbine_id, vibration, temperature, status):
    return turbine_id == "second"


@pytest.mark.parametrize(
    ("command", "folder"), [("split", "electrical"), ("audit", "windows")]
)
def test_multi_output_jobs_write_to_sink_subfolders(
    spark, run, tmp_path, command, folder
):
    messages = make_df(
        spark, SIGNAL_MESSAGES, [message(0, 0, {"timestamp": at(0).isoformat()})]
    )
    MessageLog(spark, tmp_path / "log").append(messages, close=True)
    assert run(command, *live(tmp_path)) == 0
    assert spark.read.parquet(str(tmp_path / "run/sink" / folder)).count() == 1


def test_corrupt_log_fails_acceptance_check(run, awkward_dir):
    assert (
        run("verify", "turbine-signals", f"{awkward_dir}/signal_messages.parquet") == 1
    )


def rows_written_by_live_job(spark, awkward_dir, folder, name):
    MessageLog(spark, folder / "log").append(Tables(spark, awkward_dir).messages)
    data_args = ("--data", awkward_dir)
    model_path = str(folder / "model")
    if name in ("fault-scores", "long-run-baseline"):
        assert cli.main(["train", name, *data_args, "--output", model_path], spark) == 0
    assert (
        cli.main(
            [
                "stream",
                name,
                *map(str, live(folder)),
                *data_args,
                "--model",
                model_path,
            ],
            spark,
        )
        == 0
    )
    return spark.read.parquet(str(folder / "run/sink")).count()


@pytest.fixture(scope="module")
def live_jobs(request, spark, awkward_dir, tmp_path_factory):
    def prepare_job(name):
        return partial(
            rows_written_by_live_job,
            spark.newSession(),
            awkward_dir,
            tmp_path_factory.mktemp(name),
            name,
        )

    yield from start_concurrent_cases(request, prepare_job)


@pytest.mark.parametrize("name", cli.STREAMS)
def test_every_streaming_job_writes_to_its_sink(live_jobs, name):
    assert live_jobs[name,].result() > 0


def test_sql_command_publishes_query_results(spark, run, tmp_path):
    messages = [
        message(offset, offset, {"status": status})
        for offset, status in enumerate(["idle", "fault"])
    ]
    MessageLog(spark, tmp_path / "log").append(
        make_df(spark, SIGNAL_MESSAGES, messages)
    )
    assert (
        run(
            "sql",
            "SELECT log_offset FROM live_readings WHERE status = 'fault'",
            *live(tmp_path),
        )
        == 0
    )
    assert spark.read.text(str(tmp_path / "run/sink")).collect() == [
        ('{"log_offset":1}',)
    ]


@pytest.mark.parametrize(
    "command", ["publish", "backfill", "merge", "condense", "quarantine", "deliver"]
)
def test_every_batch_job_writes_to_its_output(run, awkward_dir, tmp_path, command):
    assert run(command, "--data", awkward_dir, "--output", tmp_path / "output") == 0
    assert list((tmp_path / "output").rglob("part-*"))
