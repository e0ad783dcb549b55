"""Access to a wind-farm dataset: Parquet tables in one directory, read with explicit schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rotorlens import schemas
from rotorlens.functions.measurements import SensorRanges
from rotorlens.operators.decoding import decode_readings
from rotorlens.operators.readings import clean_measurements


class Tables:
    """The tables under `folder`, each stored as a file or directory named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def messages(self) -> DataFrame:
        """The raw message log."""
        return self._read("signal_messages", schemas.SIGNAL_MESSAGES)

    @cached_property
    def feed_messages(self) -> DataFrame:
        """Stored messages of the four output feeds."""
        return self._read("feed_messages", schemas.FEED_MESSAGES)

    def feed(self, topic: str) -> DataFrame:
        """Return the stored messages of one output feed."""
        return self.feed_messages.where(col("topic") == topic)

    @cached_property
    def all_messages(self) -> DataFrame:
        """Messages from all topics. Feed messages have a null key."""
        signals = self.messages.withColumn("topic", lit(schemas.SIGNALS_TOPIC))
        return signals.unionByName(self.feed_messages, allowMissingColumns=True)

    @cached_property
    def archive(self) -> DataFrame:
        """The typed archive as stored, including duplicate rows and invalid values."""
        return self._read("turbine_signals", schemas.TURBINE_SIGNALS)

    @cached_property
    def readings(self) -> DataFrame:
        """The archive with NaN and infinite measurements set to null."""
        return clean_measurements(self.archive)

    @cached_property
    def plausible_readings(self) -> DataFrame:
        """The archive with NaN, infinite and out-of-range measurements set to null."""
        return clean_measurements(self.archive, self.ranges)

    def plausible_live_readings(self, *column_names: str) -> DataFrame:
        """Decode the given reading columns from the message log, setting implausible measurements to null."""
        return clean_measurements(
            decode_readings(self.messages, *column_names), self.ranges
        )

    @cached_property
    def fleet(self) -> DataFrame:
        """The turbine registry, one row per turbine."""
        return self._read("fleet", schemas.FLEET)

    @cached_property
    def maintenance(self) -> DataFrame:
        """The maintenance schedule."""
        return self.current_maintenance()

    def current_maintenance(self) -> DataFrame:
        """Read the maintenance schedule with a fresh file listing."""
        return self._read("maintenance_periods", schemas.MAINTENANCE_PERIODS)

    @cached_property
    def bearings(self) -> DataFrame:
        """Every bearing ever installed, with its removal time and reason."""
        return self._read("bearings", schemas.BEARINGS)

    @cached_property
    def plausible_checks(self) -> DataFrame:
        """Bearing condition checks, with implausible measurements set to null."""
        return clean_measurements(
            self._read("bearing_checks", schemas.BEARING_CHECKS), self.ranges
        )

    @cached_property
    def reviews(self) -> DataFrame:
        """Analyst reviews of archived readings."""
        return self._read("reading_reviews", schemas.READING_REVIEWS)

    @cached_property
    def commits(self) -> DataFrame:
        """Offsets committed by the message log's consumer groups."""
        return self._read("consumer_commits", schemas.CONSUMER_COMMITS)

    @cached_property
    def ranges(self) -> SensorRanges:
        """The plausible range of each sensor. There are at most ten, so they are inlined in plans as literals."""
        ranges = self._read("sensor_ranges", schemas.SENSOR_RANGES)
        known_ranges = ranges.where(col("measurement").isin(*schemas.MEASUREMENTS))
        return {
            row.measurement: (row.min_value, row.max_value)
            for row in known_ranges.collect()
        }

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
