"""Check that streaming jobs produce the same output regardless of micro-batch boundaries, restarts or replays."""

import json
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rotorlens.operators import power_grid
from rotorlens.operators.vibration import compute_historical_baselines
from rotorlens.plans import feeds_sql, windows_sql
from rotorlens.plans.feeds import live_broker_feeds
from rotorlens.plans.replay import split_at_arrival_midpoint
from rotorlens.plans.shared_sql import LOG_CTES, floor_time
from rotorlens.scale.sizing import TASK_ROWS_SETTING
from rotorlens.schemas import (
    MAINTENANCE_PERIODS,
    ACTIVE_POWER,
    SIGNAL_MESSAGES,
    TEMPERATURE,
    VIBRATION,
)
from rotorlens.session import session_settings
from rotorlens.sources.folders import Folder
from rotorlens.sources.message_log import MessageLog
from rotorlens.sources.tables import Tables
from rotorlens.streaming import scoring, trackers, upserts, windows
from rotorlens.streaming.in_order import ONE_SPAN_PER_BATCH, ArrivalOrderedStream
from rotorlens.streaming.job import Job, await_caught_up
from rotorlens.streaming.late_drops import start_audited_statistics
from rotorlens.streaming.schedule import start_alert_screening
from rotorlens.streaming.signal_groups import SIGNAL_GROUPS, start_signal_groups
from rotorlens.streaming.tracking import start_tracking
from tests.building import LARGE_SCALE_SETTINGS, HOT_TURBINE_ID, at, make_df, message
from tests.comparing import assert_results_equal, connect_duckdb, rows


def start_long_run_baseline_check(job, tables):
    path = f"{job.sink}-baselines"
    compute_historical_baselines(tables.plausible_readings).write.mode(
        "ignore"
    ).parquet(path)
    return scoring.start_baseline_check(job, path, tables.ranges)


def make_job(spark, base_dir):
    return Job(
        spark,
        MessageLog(spark, base_dir / "log"),
        str(base_dir / "sink"),
        str(base_dir / "progress"),
    )


@pytest.fixture
def job(spark, tmp_path):
    return make_job(spark, tmp_path)


def deliver(job, messages, close=False):
    job.source.append(make_df(job.spark, SIGNAL_MESSAGES, messages), close)


def delete_last_commit(job):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(job.progress, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def sample(second, **values):
    return {
        "turbine_id": HOT_TURBINE_ID,
        "farm_id": "North",
        "timestamp": at(second).isoformat(),
        **values,
    }


def test_unordered_input_is_ingested_per_file_and_emitted_per_span(spark, job):
    unordered_df = make_df(
        spark, SIGNAL_MESSAGES, [message(second, second, b"") for second in range(200)]
    ).repartition(4)
    unordered_df.write.parquet(job.source.folder.path)
    job.source.files_per_batch = 1
    ordered_stream = ArrivalOrderedStream(
        replace(job, span_seconds=60),
        lambda messages: messages.drop("payload"),
        tasks=ONE_SPAN_PER_BATCH,
    )
    batches = []
    writer = ordered_stream.rows.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(rows(batch_df.select("log_offset")))
    )
    ordered_stream.launch(writer, job.source.messages).finish()
    offsets = [(offset,) for offset in range(200)]
    assert batches == [offsets[start : start + 60] for start in (0, 60, 120, 180)]
    assert len(list(Path(job.progress).glob("in_order/intake/commits/[0-9]*"))) == 4
    assert len(list(Path(job.progress).glob("in_order/released/*"))) == 1


def test_rows_and_columns_are_pruned_before_ordering(spark, job):
    deliver(
        job,
        [message(0, 0, sample(0, **{VIBRATION: 9})), message(1, 1, sample(1))],
        close=True,
    )
    windows.start_alert_incidents(job).finish()
    released_df = spark.read.parquet(
        f"{job.progress}/in_order/released/*/*", mergeSchema=True
    )
    assert set(released_df.columns) == {
        "arrived_at",
        "turbine_id",
        VIBRATION,
        "is_mark",
    }
    assert released_df.where("is_mark IS NULL").count() == 1


def test_event_time_windows_recover_from_crash_during_span_release(
    spark, job, awkward_dir, monkeypatch
):
    job.source.append(Tables(spark, awkward_dir).messages.repartition(3))
    job.source.files_per_batch = 1
    original_move_to, span_moves = Folder.move_to, []

    def fail_during_second_span(folder, target):
        if folder.name.startswith("span="):
            span_moves.append(folder)
            if len(span_moves) == 5:
                raise InterruptedError
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", fail_during_second_span)
    with pytest.raises(InterruptedError):
        windows.start_event_time_statistics(job).finish()
    output_df = windows.start_event_time_statistics(job).finish()
    assert_results_equal(
        output_df, connect_duckdb(awkward_dir).sql(windows_sql.POWER_GRID_EVENT_STREAM)
    )


def test_late_readings_are_recorded_and_reported_across_crash(spark, job):
    dropped_counts = []
    deliver(
        job,
        [
            message(0, 0, sample(1)),
            message(1, 1, sample(35)),
            message(2, 599, sample(2)),
        ],
    )
    deliver(
        job,
        [message(3, 600, sample(3, **{ACTIVE_POWER: 7})), message(4, 600, sample(31))],
    )
    assert rows(start_audited_statistics(job).finish()) == [("North", at(0), 3, 2, 1)]
    delete_last_commit(job)
    deliver(job, [message(5, 1_200, sample(-40))], close=True)
    audit_df = start_audited_statistics(job, on_dropped=dropped_counts.append).finish()
    assert rows(audit_df) == [
        ("North", at(-60), 1, 0, 1),
        ("North", at(0), 3, 2, 1),
        ("North", at(30), 2, 2, 0),
    ]
    assert rows(
        spark.read.parquet(f"{job.sink}/late").select("log_offset", ACTIVE_POWER)
    ) == [(3, 7.0), (5, None)]
    assert dropped_counts == [1, 1]


def test_alert_screening_applies_schedule_updates_without_changing_past_results(
    spark, job, tmp_path
):
    def write_schedule(*periods):
        columns = MAINTENANCE_PERIODS.names
        records = [
            dict(zip(columns, (period_id, HOT_TURBINE_ID, at(start), end)))
            for period_id, start, end in periods
        ]
        make_df(spark, MAINTENANCE_PERIODS, records).write.mode("overwrite").parquet(
            str(tmp_path / "schedule")
        )

    write_schedule()
    deliver(job, [])
    running_job = start_alert_screening(
        replace(job, every="50 milliseconds"), str(tmp_path / "schedule")
    )
    try:
        for second, periods in enumerate(
            [[], [(7, 0, None), (4, 1, at(2))], [(7, 0, None), (4, 1, at(2))], []]
        ):
            await_caught_up(running_job.query)
            write_schedule(*periods)
            deliver(job, [message(second, second, sample(0, **{VIBRATION: 9}))])
        await_caught_up(running_job.query)
    finally:
        running_job.query.stop()
    delete_last_commit(job)
    write_schedule((1, 0, None))
    screened_df = start_alert_screening(job, str(tmp_path / "schedule")).finish()
    screened_df = screened_df.select("log_offset", "period_id", "dispatched")
    assert rows(screened_df) == [
        (0, None, True),
        (1, 4, False),
        (2, 7, False),
        (3, None, True),
    ]


def test_signal_group_selects_its_fields_and_partitions_by_key(spark, job):
    for offset in range(3):
        deliver(
            job,
            [
                message(
                    offset,
                    offset,
                    {
                        **sample(0, status="idle", **{ACTIVE_POWER: 1}),
                        "turbine_id": f"T{offset}",
                    },
                )
            ],
        )
        start_signal_groups(job, key="farm", partitions=5).finish()
    output_rows = rows(
        MessageLog(spark, f"{job.sink}/operational").messages().drop("arrived_at")
    )
    assert [row[:3] for row in output_rows] == [
        (output_rows[0][0], offset, "North") for offset in range(3)
    ]
    assert json.loads(output_rows[2][3]) == sample(
        0, turbine_id="T2", status="idle", source_partition=0, source_offset=2
    )


def test_all_signal_groups_are_written_with_one_scan_per_batch(job, monkeypatch):
    original_write_once, plans = Folder.write_once, []

    def capture_plan(folder, df, *partition_by):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write_once(folder, df, *partition_by)

    deliver(job, [message(offset, offset, sample(offset)) for offset in range(3)])
    monkeypatch.setattr(Folder, "write_once", capture_plan)
    assert start_signal_groups(job).finish().count() == 3 * len(SIGNAL_GROUPS)
    assert "".join(plans).count("InMemoryTableScan") == 1


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS])
def test_signal_groups_write_contiguous_sorted_offsets_for_edge_case_readings(
    spark, job, settings
):
    turbine_ids = [HOT_TURBINE_ID, HOT_TURBINE_ID, HOT_TURBINE_ID, None, "", "T1"] * 10
    first_batch = [
        message(offset, 60 - offset, sample(0, turbine_id=turbine_id))
        for offset, turbine_id in enumerate(turbine_ids)
    ]
    # Synthetic payloads, deliberately malformed for this test.
    malformed_batch = [message(60, 61, None), message(61, 61, b"{")]
    last_batch = [
        message(63 + offset, 63 + offset, sample(0, turbine_id=turbine_id))
        for offset, turbine_id in enumerate(turbine_ids[:6])
    ]
    with session_settings(spark, settings):
        for batch in (
            first_batch * 2,
            malformed_batch,
            [message(62, 62, {})],
            last_batch,
        ):
            deliver(job, batch)
            start_signal_groups(job).finish()

    topic_dfs = [
        MessageLog(spark, f"{job.sink}/{topic}").messages() for topic in SIGNAL_GROUPS
    ]
    output_rows, *other_topic_rows = (rows(df.drop("payload")) for df in topic_dfs)
    assert len(output_rows) == len(first_batch) + 1 + len(last_batch)
    assert other_topic_rows == [output_rows] * 3
    for partition in range(3):
        partition_rows = [row[1:3] for row in output_rows if row[0] == partition]
        assert [offset for offset, _ in partition_rows] == list(
            range(len(partition_rows))
        )
        assert partition_rows == sorted(partition_rows, key=lambda row: row[1])
    for path in Path(job.sink).rglob("part-*"):
        offsets = pq.ParquetFile(path).read(["log_offset"])[0].to_pylist()
        assert offsets == sorted(offsets)


def test_signal_groups_are_written_exactly_once_after_crash_between_topics(
    spark, job, monkeypatch
):
    original_move_to = Folder.move_to

    def fail_on_third_topic(folder, target):
        if "electrical/segment" in target.path:
            raise InterruptedError
        original_move_to(folder, target)

    deliver(job, [message(0, 0, sample(0)), message(1, 1, sample(1))])
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patched.setattr(Folder, "move_to", fail_on_third_topic)
        start_signal_groups(job).finish()
    deliver(job, [message(2, 2, sample(2))])
    start_signal_groups(job).finish()
    for topic in SIGNAL_GROUPS:
        output_df = MessageLog(spark, f"{job.sink}/{topic}").messages()
        assert rows(output_df.select("log_offset", "arrived_at")) == [
            (offset, at(offset)) for offset in range(3)
        ]
    assert not list(Path(job.sink).rglob("_draft-*"))


def test_micro_batches_drop_no_more_than_per_record_watermark(spark, job, awkward_dir):
    job.source.files_per_batch = 1
    for batch_df in split_at_arrival_midpoint(Tables(spark, awkward_dir).messages):
        job.source.append(batch_df)
    output_df = windows.start_event_time_statistics(job).finish()
    counts = {
        tuple(key): count
        for *key, count in rows(
            output_df.select("farm_id", "window_end", "turbine_count")
        )
    }
    assert len(counts) == output_df.count()
    bounds_sql = f"""WITH {LOG_CTES}
        SELECT farm_id, window_end, count(*) FILTER (newest < window_end + INTERVAL 5 SECOND), count(*) FROM (
            SELECT farm_id, {floor_time("event_time", 30)} + INTERVAL 30 SECOND AS window_end,
                max(event_time) OVER (ORDER BY arrived_at) AS newest
            FROM live
        ) WHERE window_end + INTERVAL 5 SECOND <= (SELECT max(event_time) FROM live) GROUP BY ALL"""
    for *key, on_time_count, total_count in rows(
        connect_duckdb(awkward_dir).sql(bounds_sql)
    ):
        assert on_time_count <= counts.pop(tuple(key), 0) <= total_count
    assert not counts


def test_late_reading_is_counted_until_window_closes(job):
    for offset, event_seconds in enumerate([(1, 29), (34, 21), (36,), (10,), (70,)]):
        deliver(
            job,
            [
                message(
                    10 * offset + index,
                    offset,
                    sample(second, **{ACTIVE_POWER: second}),
                )
                for index, second in enumerate(event_seconds)
            ],
        )
        running_job = windows.start_event_time_statistics(job)
        output_df = running_job.finish()
    assert rows(output_df.select("window_start", "total_power_kw")) == [
        (at(0), 1.0 + 29 + 21),
        (at(30), 34.0 + 36),
    ]
    assert running_job.query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_late_reading_is_counted_in_open_sliding_windows(job):
    for offset, second in enumerate([10, 70, 20, 500]):
        deliver(job, [message(offset, offset, sample(second))])
        output_df = windows.start_event_time_statistics(
            job, power_grid.SLIDING_WINDOW_SECONDS, 30
        ).finish()
    counts = dict(rows(output_df.select("window_end", "turbine_count")))
    assert [counts[at(end)] for end in (30, 60, 90, 120, 150)] == [1, 1, 3, 3, 1]


def test_inactivity_is_reported_before_turbine_resumes(spark, job, awkward_dir):
    def process_messages(*messages):
        deliver(job, list(messages))
        inactivity_df = start_tracking(
            job, trackers.InactivityTracker(Tables(spark, awkward_dir).fleet)
        ).finish()
        return rows(inactivity_df.select("last_heard_at", "resumed_at"))

    assert process_messages(message(0, 0, sample(0)), message(1, 60, b"")) == []
    assert process_messages(message(2, 60.001, b"")) == [(at(0), None)]
    assert process_messages(message(3, 90, b"")) == [(at(0), None)]
    assert process_messages(
        message(4, 100, sample(100)), message(5, 160, sample(160))
    ) == [(at(0), at(100))]
    assert process_messages(
        message(6, 160, sample(160)), message(7, 220, sample(220)), message(8, 230, b"")
    ) == [(at(0), at(100))]
    assert spark.read.parquet(job.sink).count() == 2


def test_alert_exactly_one_minute_later_extends_incident_across_restart(job):
    alert_payload = sample(0, **{VIBRATION: 9})
    deliver(job, [message(0, 0, alert_payload), message(1, 60, b"")])
    windows.start_alert_incidents(job).finish()
    deliver(
        job,
        [message(2, 60, alert_payload), message(3, 120.001, alert_payload)],
        close=True,
    )
    incidents_df = windows.start_alert_incidents(job).finish()
    assert rows(incidents_df.select("started_at", "alerts")) == [
        (at(0), 2),
        (at(120.001), 1),
    ]


def test_deduplication_state_is_retained_at_least_one_hour_then_expires(job):
    for offset, second in enumerate([2_399, 2_401, 5_999, 20_000]):
        deliver(job, [message(offset, second, sample(0))])
    assert rows(windows.start_deduplication(job).finish().select("log_offset")) == [
        (0,),
        (3,),
    ]


def test_large_backlog_is_deduplicated_across_micro_batches(job):
    deliver(
        job,
        [
            message(offset, 400 * offset, sample(second))
            for offset, second in enumerate([0, 1, 0, 2, 1])
        ],
    )
    with session_settings(job.spark, {TASK_ROWS_SETTING: "1"}):
        deduplicated_df = windows.start_deduplication(
            replace(job, state_partitions=2)
        ).finish()
    assert rows(deduplicated_df.select("log_offset")) == [(0,), (1,), (3,)]
    assert job.sink_folder.numbers("batch") == [0, 1, 2]


def test_upsert_table_rejects_job_with_lost_checkpoint(job):
    for offset in range(2):
        deliver(job, [message(offset, offset, sample(offset))])
    upserts.start_turbine_state(job).finish()
    with pytest.raises(Exception, match="does not belong to a job"):
        upserts.start_turbine_state(
            replace(job, progress=f"{job.progress}-new")
        ).finish()


def test_live_feeds_fall_back_to_folders_without_broker(spark, awkward_dir):
    result = {
        topic: rest for topic, *rest in rows(live_broker_feeds(spark, awkward_dir))
    }
    reference_sql = f"SELECT topic, sum(messages), count(farm_id) FROM ({feeds_sql.FAN_OUT_JOB}) GROUP BY topic"
    expected = {
        topic: [*counts, "folders"]
        for topic, *counts in connect_duckdb(awkward_dir).sql(reference_sql).fetchall()
    }
    assert result.pop("power-grid")[1:] == expected.pop("power-grid")[1:]
    assert result == expected
