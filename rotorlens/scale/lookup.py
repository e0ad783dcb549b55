"""Skew-aware joins of a large DataFrame to a lookup table with few rows per key but potentially many keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from rotorlens.scale.sizing import find_hot_keys, fits_broadcast

# A stream cannot be scanned for hot keys in advance, so every key is salted into this many buckets.
_STREAM_LOOKUP_CHUNKS = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch or streaming `df` to `lookup_df` on `join_keys`; `how` is inner, left, left_semi or left_anti.

    A lookup table within the session's broadcast threshold is broadcast to avoid shuffling `df`. Otherwise, hot keys
    (all keys, for a stream) are salted across several tasks, and only the lookup rows for those keys are replicated.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    if df.isStreaming:
        return _salted_join(df, lookup_df, join_keys, how, lit(_STREAM_LOOKUP_CHUNKS))
    hot_keys = find_hot_keys(df, join_keys)
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), how)
    salt_counts_df = broadcast(
        df.sparkSession.createDataFrame(
            list(hot_keys.pieces.items()), "_key long, _pieces int"
        )
    )
    df, lookup_df = (
        side.join(salt_counts_df, hot_keys.fingerprint == col("_key"), "left").drop(
            "_key"
        )
        for side in (df, lookup_df)
    )
    return _salted_join(df, lookup_df, join_keys, how, coalesce("_pieces", lit(1)))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    """Salt the join by input partition ID, which spreads even exact duplicates and is stable across task retries."""
    salted_df = df.withColumn("_salt", pmod(spark_partition_id(), num_salts)).drop(
        "_pieces"
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_pieces")
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
