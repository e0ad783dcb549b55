"""Streaming jobs that score each reading against saved baselines or models fitted on the archive."""

from pyspark.sql.functions import col

from rotorlens.functions.measurements import SensorRanges, all_not_null
from rotorlens.functions.rules import is_in_service
from rotorlens.models import bearing_fault
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.fleet import join_by_turbine
from rotorlens.operators.readings import clean_measurements, filter_running
from rotorlens.operators.vibration import exceeds_baseline
from rotorlens.schemas import LOG_POSITION_COLUMNS, TEMPERATURE, VIBRATION
from rotorlens.sources.folders import Folder
from rotorlens.streaming.job import Job, RunningJob


def start_baseline_check(
    job: Job, baselines_path: str, ranges: SensorRanges
) -> RunningJob:
    """Append readings where a running turbine's vibration exceeds its saved `compute_historical_baselines` limit."""
    baselines = job.spark.read.parquet(baselines_path)
    readings = clean_measurements(
        decode_readings(job.messages(), "turbine_id", VIBRATION, "status"), ranges
    )
    flagged = join_by_turbine(filter_running(readings, VIBRATION), baselines).where(
        exceeds_baseline()
    )
    return job.append(
        flagged.select(
            *LOG_POSITION_COLUMNS,
            "turbine_id",
            VIBRATION,
            "baseline_median",
            "baseline_limit"
        )
    )


def start_fault_scoring(
    job: Job, model_path: str, ranges: SensorRanges, alert_threshold: float = 0.5
) -> RunningJob:
    """Append the saved model's bearing fault probability for each in-service reading with vibration and temperature."""
    model = bearing_fault.BearingFaultModel.load(Folder(job.spark, model_path))
    readings = decode_readings(
        job.messages(), "turbine_id", "status", *bearing_fault.INPUT_COLUMNS
    )
    readings = clean_measurements(readings, ranges)
    valid_readings = readings.where(
        all_not_null(VIBRATION, TEMPERATURE) & is_in_service()
    )
    scored = valid_readings.select(
        *LOG_POSITION_COLUMNS, "turbine_id", VIBRATION, model.score().alias("score")
    )
    return job.append(scored.withColumn("is_alert", col("score") >= alert_threshold))
