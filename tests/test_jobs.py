"""Batch write jobs are safe to rerun after an interruption and modify only the affected data."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    from_json,
    json_object_keys,
    lit,
    raise_error,
    when,
)

from rotorlens.functions.payloads import WIRE_FORMAT
from rotorlens.jobs.archive import Archive, store_window_statistics
from rotorlens.jobs.backfill import backfill
from rotorlens.jobs.delivery import deliver_unread
from rotorlens.jobs.quarantine import quarantine
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.feeds import ALERTS, FEEDS
from rotorlens.plans.feeds import encode_json
from rotorlens.plans.messages import publish_signals
from rotorlens.schemas import (
    ACTIVE_POWER,
    READING,
    READING_COLUMNS,
    SIGNAL_MESSAGES,
    TURBINE_SIGNALS,
)
from rotorlens.sources import stored
from rotorlens.sources.folders import Folder, OwnedFolder
from rotorlens.sources.scratch import get_checkpoint_folder
from rotorlens.sources.tables import Tables
from tests.building import HOT_TURBINE_ID, at, make_df, message, make_reading
from tests.comparing import assert_results_equal, rows

NEXT_DAY_OFFSET_SECONDS = 3_600


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def list_files(folder: Path) -> set[Path]:
    part_files = set(folder.rglob("part-*"))
    assert part_files
    return part_files


@pytest.fixture
def archive(spark, tmp_path):
    readings = [
        make_reading(0, 0, **{ACTIVE_POWER: 1}),
        make_reading(1, NEXT_DAY_OFFSET_SECONDS, **{ACTIVE_POWER: 2}),
        make_reading(2, NEXT_DAY_OFFSET_SECONDS + 1, **{ACTIVE_POWER: 3}),
    ]
    return Archive(spark, tmp_path / "archive").create(
        make_df(spark, TURBINE_SIGNALS, readings)
    )


@pytest.fixture
def corrections(spark):
    bodies = (
        {
            "turbine_id": HOT_TURBINE_ID,
            "timestamp": at(NEXT_DAY_OFFSET_SECONDS + second).isoformat(),
            ACTIVE_POWER: 9,
        }
        for second in (1, 2)
    )
    return make_df(
        spark,
        SIGNAL_MESSAGES,
        [message(offset, 0, body) for offset, body in enumerate(bodies)],
    )


EXPECTED_MERGED_ROWS = [
    ("archive", 1.0),
    ("archive", 2.0),
    ("corrected", 9.0),
    ("new", 9.0),
]


def test_merge_is_idempotent_and_preserves_other_partitions(
    archive, corrections, tmp_path
):
    unaffected_files = list_files(tmp_path / "archive/event_date=2026-02-28")
    for _ in range(2):
        assert (
            rows(archive.merge(corrections).read().select("origin", ACTIVE_POWER))
            == EXPECTED_MERGED_ROWS
        )
    assert list_files(tmp_path / "archive/event_date=2026-02-28") == unaffected_files


def test_merge_recovers_from_interrupted_partition_overwrite(
    archive, corrections, tmp_path, monkeypatch
):
    original_move_to = Folder.move_to

    def fail_after_backup(folder, target):
        original_move_to(folder, target)
        if "_replaced" in target.path:
            raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "move_to", fail_after_backup)
        archive.merge(corrections)
    assert not (tmp_path / "archive/event_date=2026-03-01").exists()
    archive = Archive(corrections.sparkSession, tmp_path / "archive")
    for _ in range(2):
        assert (
            rows(archive.merge(corrections).read().select("origin", ACTIVE_POWER))
            == EXPECTED_MERGED_ROWS
        )


def test_merge_finds_affected_partitions_without_scanning_files(
    archive, corrections, monkeypatch
):
    original_names_touched_by = stored.PartitionedTable.names_touched_by
    scanned_files = []

    def record_input_files(table, changes):
        scanned_files.append(changes.inputFiles())
        return original_names_touched_by(table, changes)

    monkeypatch.setattr(stored.PartitionedTable, "names_touched_by", record_input_files)
    assert (
        rows(archive.merge(corrections).read().select("origin", ACTIVE_POWER))
        == EXPECTED_MERGED_ROWS
    )
    assert scanned_files == [[]]


# Synthetic payloads that are deliberately corrupt or incomplete.
@pytest.mark.parametrize(
    "bodies",
    [
        [],
        [
            None,
            b"",
            b"{",
            {"timestamp": at(0).isoformat()},
            {"turbine_id": HOT_TURBINE_ID, "timestamp": None},
        ],
    ],
)
def test_merge_without_valid_messages_rewrites_no_partitions(
    spark, archive, tmp_path, bodies
):
    files_before = list_files(tmp_path / "archive")
    archive.merge(
        make_df(
            spark,
            SIGNAL_MESSAGES,
            [message(offset, 0, body) for offset, body in enumerate(bodies)],
        )
    )
    assert list_files(tmp_path / "archive") == files_before


@pytest.mark.parametrize(
    "text",
    ["0001-01-01T00:00:00+05:00", "2026-03-01T02:00:00+05:00", "9999-12-31T12:00:00Z"],
)
def test_merge_preserves_existing_rows_for_any_utc_date(spark, tmp_path, text):
    archive = Archive(spark, tmp_path / "archive")
    archive.create(
        make_df(
            spark, TURBINE_SIGNALS, [make_reading(0, 0, "old", timestamp_text=text)] * 2
        )
    )
    archive.merge(
        make_df(
            spark,
            SIGNAL_MESSAGES,
            [message(0, 0, {"turbine_id": "", "timestamp": text})] * 2,
        )
    )
    assert rows(archive.read().select("turbine_id", "origin")) == [
        ("", "new"),
        ("old", "archive"),
    ]


def test_merge_shuffles_each_column_once(archive, corrections, monkeypatch):
    written = []
    monkeypatch.setattr(
        stored.PartitionedTable, "replace", lambda _, merged: written.append(merged)
    )
    archive.merge(corrections)
    partial_aggregate = written[0]._jdf.queryExecution().sparkPlan()
    while "partial_" not in partial_aggregate.simpleString(100):
        partial_aggregate = partial_aggregate.child()
    shuffle_schema = partial_aggregate.schema().catalogString()
    assert [
        shuffle_schema.count(name)
        for name in ("arrived_at", "log_offset", "reading_id", ACTIVE_POWER)
    ] == [1, 1, 1, 1]


def test_merge_deduplicates_by_source_arrival_and_position_and_preserves_nulls(
    spark, tmp_path
):
    def make_power_message(turbine_id, offset, second, power, partition_id=0):
        body = {
            "turbine_id": turbine_id,
            "timestamp": at(0).isoformat(),
            ACTIVE_POWER: power,
        }
        return message(offset, second, body, partition_id)

    readings = [
        make_reading(0, 0, "by id", **{ACTIVE_POWER: 9}),
        make_reading(1, 0, "by id"),
        make_reading(2, 0, "by arrival", arrived_at=at(5), **{ACTIVE_POWER: 1}),
        make_reading(3, 0, "by arrival", **{ACTIVE_POWER: 9}),
        make_reading(4, 0, "by source", arrived_at=at(99), **{ACTIVE_POWER: 9}),
        make_reading(5, 0, None),
        make_reading(6, 0, timestamp_text=None),
    ]
    messages = [
        make_power_message("by source", 0, 1, None),
        make_power_message("by partition", 1, 1, 9),
        make_power_message("by partition", 0, 1, 2, partition_id=1),
        make_power_message("by offset", 2, 1, 9),
        make_power_message("by offset", 3, 1, 3),
        make_power_message(None, 4, 1, 9),
    ]
    archive = Archive(spark, tmp_path / "archive").create(
        make_df(spark, TURBINE_SIGNALS, readings * 2)
    )
    for batch in (messages * 2, messages[:2]):
        merged = archive.merge(make_df(spark, SIGNAL_MESSAGES, batch)).read()
        assert rows(merged.select("turbine_id", "origin", ACTIVE_POWER)) == [
            ("by arrival", "archive", 1.0),
            ("by id", "archive", None),
            ("by offset", "new", 3.0),
            ("by partition", "new", 2.0),
            ("by source", "corrected", None),
        ]


def test_backfill_matches_live_feeds_and_overwrites_only_requested_day(
    tables, tmp_path
):
    backfill(tables.readings, tmp_path)
    first_day, second_day = (
        tmp_path / f"alerts/arrival_date={day}" for day in ("2026-02-28", "2026-03-01")
    )
    files_before = list_files(first_day), list_files(second_day)
    written = backfill(tables.readings, tmp_path, day=date(2026, 3, 1))
    assert list_files(first_day) == files_before[0]
    assert list_files(second_day).isdisjoint(files_before[1])
    for feed in FEEDS:
        assert_results_equal(
            written[feed.topic].drop("arrival_date"), feed.rows(tables.readings)
        )


def test_backfill_clears_partitions_without_alerts_and_backs_up_old_rows(
    tables, tmp_path
):
    original_count = backfill(tables.readings, tmp_path, feeds=[ALERTS])[
        "alerts"
    ].count()
    assert backfill(tables.readings, tmp_path, feeds=[ALERTS.using(rule=lit(False))])[
        "alerts"
    ].isEmpty()
    [backup_dir] = (tmp_path / "alerts/_replaced").iterdir()
    assert tables.spark.read.parquet(str(backup_dir)).count() == original_count > 0


def test_feeds_round_trip_through_json(spark, awkward_dir, tables):
    encoded = encode_json(spark, awkward_dir)
    for feed in FEEDS:
        messages = encoded.where(col("topic") == feed.topic)
        assert rows(messages.select(json_object_keys("payload")).distinct()) == [
            (feed.schema.names,)
        ]
        decoded = messages.select(
            from_json("payload", feed.schema, WIRE_FORMAT).alias("row")
        ).select("row.*")
        assert_results_equal(decoded, feed.rows(tables.readings))


def test_window_statistics_are_partitioned_by_utc_date(tables, tmp_path):
    store_window_statistics(tables.plausible_readings, str(tmp_path))
    days = sorted(
        path.name.partition("=")[2] for path in tmp_path.glob("window_date=*")
    )
    assert days == ["2000-01-01", "2026-02-28", "2026-03-01"]


def test_window_statistics_lose_no_readings_across_overlapping_batches(spark, tmp_path):
    first_day = [make_reading(i, i, **{ACTIVE_POWER: 10.0}) for i in range(3)]
    second_day = [
        make_reading(3, NEXT_DAY_OFFSET_SECONDS),
        make_reading(
            4, 5, arrived_at=at(NEXT_DAY_OFFSET_SECONDS), **{ACTIVE_POWER: 50.0}
        ),
        first_day[0],
    ]
    for batch in (first_day, second_day, second_day):
        table = store_window_statistics(
            make_df(spark, TURBINE_SIGNALS, batch), str(tmp_path / "table")
        )
    assert rows(table.select("window_start", "readings", "power_mean")) == [
        (at(0), 4, 20.0),
        (at(NEXT_DAY_OFFSET_SECONDS), 1, None),
    ]

    table.write.partitionBy("window_date").parquet(str(tmp_path / "expired"))
    with pytest.raises(ValueError, match="no longer has the readings"):
        store_window_statistics(
            make_df(spark, TURBINE_SIGNALS, second_day), str(tmp_path / "expired")
        )


def test_quarantine_routes_each_reading_unchanged_to_exactly_one_table(
    tables, tmp_path
):
    accepted, quarantined = quarantine(
        tables.readings, tables.fleet, tables.ranges, tmp_path / "validated"
    )
    assert rows(accepted.select("verdict").distinct()) == [("accepted",)]
    assert quarantined.where("verdict = 'accepted'").isEmpty()
    assert_results_equal(
        accepted.union(quarantined).select(*TURBINE_SIGNALS.names),
        tables.readings.distinct(),
    )


def test_published_payloads_decode_to_original_readings(spark, awkward_dir, tables):
    published = publish_signals(spark, awkward_dir)
    assert published.columns == ["reading_id", "message_key", "partition_id", "payload"]
    expected = rows(tables.readings.select("reading_id", *READING_COLUMNS).distinct())
    bodies = [
        (reading_id, key, json.loads(payload))
        for reading_id, key, _, payload in rows(published)
    ]
    assert [(reading_id, *body.values()) for reading_id, _, body in bodies] == expected
    assert all(
        list(body) == READING.names and body["turbine_id"] == key
        for _, key, body in bodies
    )
    assert (
        rows(decode_readings(published).select("reading_id", *READING_COLUMNS))
        == expected
    )


def test_subsequent_deliveries_contain_only_new_messages(spark, tables, tmp_path):
    assert not deliver_unread(tables.messages, tables.commits, tmp_path).isEmpty()
    assert deliver_unread(tables.messages, tables.commits, tmp_path).isEmpty()
    extended_log = tables.messages.union(
        make_df(spark, SIGNAL_MESSAGES, [message(2**40, 0, {})])
    )
    groups = rows(tables.commits.select("group_id").distinct())
    assert rows(deliver_unread(extended_log, tables.commits, tmp_path)) == [
        (*group, 0, 2**40, True, "?", "?") for group in groups
    ]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    folder = Folder(spark, tmp_path / "table")
    with pytest.raises(Exception, match="task lost"):
        folder.write_once(
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error(lit("task lost")))
            )
        )
    assert not folder.exists()
    assert (
        folder.write_once(spark.range(3)).count()
        == folder.write_once(spark.range(5)).count()
        == 3
    )


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(Folder(spark, tmp_path))


def test_snapshots_from_previous_runs_are_retained(spark, tmp_path):
    for batches in (range(3), range(3, 7)):
        snapshots = stored.SnapshotTable(Folder(spark, tmp_path), "id long")
        for batch_id in batches:
            snapshots.save(snapshots.before(batch_id).union(spark.range(1)), batch_id)
    assert snapshots.latest().count() == 7
    assert snapshots.folder.numbers("batch") == [1, 2, 5, 6]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
