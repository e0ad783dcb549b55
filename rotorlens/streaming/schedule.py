"""Check streaming alerts against a maintenance schedule that planners can update while the job runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rotorlens.functions.rules import AlertRule
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.maintenance import with_maintenance_period
from rotorlens.schemas import MAINTENANCE_PERIODS, LOG_POSITION_COLUMNS
from rotorlens.streaming.job import Job, RunningJob

_SCREENING_SCHEMA = "partition_id long, log_offset long, turbine_id string, arrived_at timestamp, period_id long, dispatched boolean"


def start_alert_screening(
    job: Job, schedule_path: str, rule: AlertRule = AlertRule()
) -> RunningJob:
    """Append each alert exactly once, either with the maintenance period that suppresses it or as `dispatched`.

    The maintenance table is reloaded for every micro-batch, so inserted, updated or deleted periods take effect
    without a restart. Results already written are not overwritten if their micro-batch is replayed.
    """
    alerts = decode_readings(job.messages(), *AlertRule.INPUT_COLUMNS).where(
        rule.column()
    )
    sink = job.sink_folder

    def screen_batch(batch: DataFrame, batch_id: int) -> None:
        periods = batch.sparkSession.read.schema(MAINTENANCE_PERIODS).parquet(
            schedule_path
        )
        try:
            enriched = with_maintenance_period(
                batch.persist(), periods, "arrived_at", LOG_POSITION_COLUMNS
            )
            (sink / f"batch={batch_id}").write_once(
                enriched.withColumn("dispatched", col("period_id").isNull())
            )
        finally:
            batch.unpersist()

    writer = alerts.select(
        *LOG_POSITION_COLUMNS, "turbine_id", "arrived_at"
    ).writeStream.foreachBatch(screen_batch)
    return job.launch(writer, lambda: sink.read(_SCREENING_SCHEMA).drop("batch"))
