"""Delivers unread messages to each consumer group."""

from pyspark.sql import DataFrame

from rotorlens.operators import consumers
from rotorlens.schemas import CONSUMER_COMMITS
from rotorlens.sources.folders import Folder


def deliver_unread(messages: DataFrame, commits: DataFrame, path: str) -> DataFrame:
    """Write unread messages (`delivered`) and new offsets (`positions`) to `path/run=N`, and return the messages.

    Both outputs are committed atomically. Each run resumes from the later of the consumer group's own commit and
    the one saved by the previous run, so no message is redelivered unless the group rewinds its offset.
    """
    output_dir = Folder(messages.sparkSession, path)
    last_run_id = max(output_dir.numbers("run"), default=-1)
    saved_commits_df = (output_dir / f"run={last_run_id}/positions").read(
        CONSUMER_COMMITS
    )
    offsets_df = consumers.positions(messages, commits.unionByName(saved_commits_df))
    unread_df = consumers.summarize_unread_messages(messages, offsets_df)
    run_dir = output_dir / f"run={last_run_id + 1}"
    with run_dir.draft() as staging_dir:
        unread_df.write.parquet((staging_dir / "delivered").path)
        consumers.build_end_offset_commits(offsets_df).write.parquet(
            (staging_dir / "positions").path
        )
    return (run_dir / "delivered").read(unread_df.schema)
