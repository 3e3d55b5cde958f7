"""Join per-key lookup tables to rows, handling large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    MapType,
    StringType,
    StructType,
)

from rakewell.session import (
    materialize,
    max_broadcast_bytes,
    max_group_rows,
    shuffle_partitions,
)

# Only the most frequent keys are salted. Any other key holds under 1/MAX_SALTED_KEYS of the rows and
# is joined unsalted; adaptive query execution can still split its partition.
MAX_SALTED_KEYS = 10_000
_SKEW_SAMPLE_FRACTION = 0.01


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup``, which has one row per key, to ``df`` using null-safe equality.

    The lookup size is computed first, so it should be stored or materialized. If it fits the broadcast
    limit, ``df`` is not shuffled. Otherwise both sides are shuffled and skewed keys are salted.
    Pass ``key_sizes`` (the keys and their row count ``n``) to avoid sampling ``df`` for skewed keys.
    """
    if not on:
        return null_safe_join(df, lookup, on, how)
    size = size_in_bytes(lookup)
    if size <= max_broadcast_bytes(df.sparkSession):
        return null_safe_join(df, broadcast(lookup), on, how)
    return salted_join(df, lookup, on, how, key_sizes, size)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_sizes: DataFrame | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Shuffle-join ``lookup`` to ``df``, salting skewed keys. Use when the lookup grows with ``df``."""
    spark = df.sparkSession
    size = size_in_bytes(lookup) if lookup_bytes is None else lookup_bytes
    # A hash join avoids sorting the rows, but each lookup partition must fit in memory.
    strategy = (
        "shuffle_hash"
        if size <= max_broadcast_bytes(spark) * shuffle_partitions(spark)
        else "merge"
    )
    salt_counts = compute_salt_counts(df, on, key_sizes)
    if salt_counts.isEmpty():
        return null_safe_join(df, lookup.hint(strategy), on, how)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side, broadcast(salt_counts), on)
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Salt by input partition ID, which is stable across retries, unlike a random salt.
    salted_df = with_salt(df, expr("spark_partition_id() % coalesce(_salts, 1)"))
    replicated_lookup = with_salt(
        lookup, expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return null_safe_join(
        salted_df, replicated_lookup.hint(strategy), [*on, "_salt"], how
    ).drop("_salt")


def add_global_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the values of the single-row ``stats`` to ``df`` as literal columns."""
    row = stats.first()
    return df.withColumns(
        {
            field.name: lit(row[field.name] if row else None).cast(field.dataType)
            for field in stats.schema
        }
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe left, inner or anti join of unskewed inputs, letting Spark choose the strategy.

    Without join keys, ``right`` must have at most one row, which matches every row of ``left``.
    """
    if not on:
        if how == "left_anti":
            return left.filter(lit(right.isEmpty()))
        return add_global_stats(left, right).filter(
            lit(how == "left" or not right.isEmpty())
        )
    right_keys = {name: f"_right_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def size_in_bytes(df: DataFrame) -> int:
    """Compute the in-memory size of ``df`` from its rows, since estimates after an aggregation can be far off."""
    row_bytes = lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, DoubleType
        ):
            row_bytes += zeroifnull(8 * (array_size(field.name) + 2))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += zeroifnull(octet_length(to_json(field.name)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def compute_salt_counts(
    df: DataFrame, on: Sequence[str], key_sizes: DataFrame | None = None
) -> DataFrame:
    """Return the keys too large for one task and their salt count ``_salts``, capped to allow broadcasting."""
    limit = max_group_rows(df.sparkSession)
    if key_sizes is None:
        sampled_keys = df.select(*on).sample(_SKEW_SAMPLE_FRACTION, seed=0)
        key_sizes = sampled_keys.groupBy(*on).agg(
            (count("*") / _SKEW_SAMPLE_FRACTION).alias("n")
        )
    skewed_keys = (
        key_sizes.filter(col("n") > limit).orderBy(desc("n")).limit(MAX_SALTED_KEYS)
    )
    return materialize(
        skewed_keys.select(*on, ceil(col("n") / limit).cast("int").alias("_salts"))
    )
