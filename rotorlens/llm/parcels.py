"""Group large numbers of small records without the overhead of one Spark row per record.

Each task hash-partitions its records into buckets and emits one row of arrays per bucket, called a parcel. Spark groups
the parcels, and each bucket is then processed as one Arrow batch. The bucket count scales with the data, so buckets
stay small. A parcel's binary values are compressed together, since the shuffle codec does poorly on short strings.

With very many buckets, parcels are shuffled in multiple stages to keep them full. Records can be pre-aggregated at each
stage, so a hot key present in every block reaches its bucket only a few thousand times, regardless of corpus size.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from zstandard import ZstdCompressor, ZstdDecompressor

from rotorlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    find_runs,
)
from rotorlens.llm.texts import MEBIBYTE, Texts
from rotorlens.scale.sizing import get_shuffle_parallelism

# Maximum number of parcels per block of records. A higher bucket count requires multiple shuffle stages.
FAN_OUT_SETTING = "spark.rotorlens.parcels.fanOut"
_FAN_OUT = 4096

_PACK_BUFFER_BYTES = 8 * MEBIBYTE

# Sentinel `bucket` for a record that no longer needs to be co-located with any other.
ANY_BUCKET = -1

_BUNDLED_TYPES = {"binary": "struct<lengths: array<int>, compressed: binary>"}

Step = Callable[..., pa.RecordBatch]


def parcel_schema(**types: str) -> str:
    """Return the parcel DDL schema for records with the given column types."""
    columns = (
        f"{name} {_BUNDLED_TYPES.get(data_type, f'array<{data_type}>')}"
        for name, data_type in types.items()
    )
    return ", ".join(["route long, bucket array<long>", *columns])


@dataclass(frozen=True)
class Buckets:
    """Hash-partitions records into `count` buckets by an integer key."""

    count: int
    fan_out: int

    @classmethod
    def sized(cls, spark: SparkSession, total_size: int, bucket_size: int) -> "Buckets":
        """Create enough buckets to hold `total_size` at about `bucket_size` each, and at least one per task."""
        count = max(get_shuffle_parallelism(spark), math.ceil(total_size / bucket_size))
        return cls(count, int(spark.conf.get(FAN_OUT_SETTING, str(_FAN_OUT))))

    @property
    def hops(self) -> int:
        """The number of shuffle stages needed to route a record to its bucket."""
        return next(
            num_stages
            for num_stages in itertools.count(1)
            if self.fan_out**num_stages >= self.count
        )

    def address(
        self, by: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Return the records with a `bucket` column computed by hashing the key `by`."""
        return pa.record_batch(
            {"bucket": (mix64(by) % self.count).view(np.int64), **columns}
        )

    def pack(self, by: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        """Pack records into parcels, routing records with the same `by` key to the same bucket."""
        return _pack_parcels(self.address(by, **columns), self._strides()[0])

    def pack_together(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pack batches from `address` into parcels, buffering small batches to avoid nearly empty parcels."""
        buffer, buffered_bytes = [], 0
        for records in batches:
            buffer.append(records)
            buffered_bytes += records.nbytes
            if buffered_bytes >= _PACK_BUFFER_BYTES:
                yield _pack_parcels(pa.concat_batches(buffer), self._strides()[0])
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _pack_parcels(pa.concat_batches(buffer), self._strides()[0])

    def reduce(
        self,
        parcels: DataFrame,
        reducer: Step,
        schema: str,
        combine: Step | None = None,
        **kwargs,
    ) -> DataFrame:
        """Apply `reducer(records, **kwargs)` to all the records in each bucket.

        Intermediate stages may apply `combine` to arbitrary subsets of the records, including their `bucket` column.
        """
        for stride, next_stride in itertools.pairwise(self._strides()):
            parcels = _reshuffle_parcels(
                parcels, stride, next_stride, combine or (lambda records: records)
            )

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            return pa.table(reducer(_unpack_parcels(bucket), **kwargs))

        return (
            parcels.drop("bucket").groupBy("route").applyInArrow(reduce_bucket, schema)
        )

    def _strides(self) -> list[int]:
        """Return the buckets per route for each stage. All stages use the same fan-out to avoid tiny parcels."""
        num_stages = self.hops
        fan_out = next(
            candidate
            for candidate in itertools.count(1)
            if candidate**num_stages >= self.count
        )
        return [fan_out**stage for stage in reversed(range(num_stages))]


def _pack_parcels(records: pa.RecordBatch, stride: int) -> pa.RecordBatch:
    route = records["bucket"].to_numpy() // stride
    order = np.argsort(
        route.astype(np.min_scalar_type(route.max(initial=0))), kind="stable"
    )
    starts, lengths = find_runs(route[order])
    columns = {
        name: _pack_column(records[name].take(order), lengths)
        for name in records.column_names
    }
    return pa.record_batch({"route": route[order[starts]], **columns})


def _unpack_parcels(parcels: pa.Table) -> pa.RecordBatch:
    names = [name for name in parcels.column_names if name not in ("route", "lane")]
    return pa.record_batch(
        {name: _unpack_column(parcels[name].combine_chunks()) for name in names}
    )


def _pack_column(values: pa.Array, counts: np.ndarray) -> pa.Array:
    if not pa.types.is_binary(values.type):
        return to_list_array(values, counts)
    (data, offsets), compress = Texts.of(values), ZstdCompressor(level=1).compress
    compressed = [
        compress(data[start:end])
        for start, end in itertools.pairwise(
            offsets[lengths_to_offsets(counts)].tolist()
        )
    ]
    lengths = to_list_array(np.diff(offsets).astype(np.int32), counts)
    return pa.StructArray.from_arrays(
        [lengths, pa.array(compressed, pa.binary())], ["lengths", "compressed"]
    )


def _unpack_column(packed: pa.Array) -> pa.Array:
    if not pa.types.is_struct(packed.type):
        return packed.flatten()
    data = b"".join(
        map(
            ZstdDecompressor().decompress,
            packed.field("compressed").to_numpy(zero_copy_only=False),
        )
    )
    return to_binary_array(
        np.frombuffer(data, np.uint8), packed.field("lengths").flatten().to_numpy()
    )


def _reshuffle_parcels(
    parcels: DataFrame, stride: int, next_stride: int, combine: Step
) -> DataFrame:
    """Shuffle parcels and repack them for the next stage's finer-grained routes.

    Each route is salted with one `lane` value per bucket, so each group holds about one bucket's worth of data.
    """

    def repack(group: pa.Table) -> pa.Table:
        records = combine(_unpack_parcels(group))
        buckets = records["bucket"].to_numpy()
        default_bucket = group["route"][0].as_py() * stride + group["lane"][0].as_py()
        records = records.set_column(
            0,
            "bucket",
            pa.array(np.where(buckets == ANY_BUCKET, default_bucket, buckets)),
        )
        return pa.table(_pack_parcels(records, next_stride))

    salted = parcels.withColumn("lane", pmod(xxhash64(*parcels.columns), lit(stride)))
    return salted.groupBy("route", "lane").applyInArrow(repack, parcels.schema)
