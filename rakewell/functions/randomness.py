"""Deterministic random numbers derived from row keys, independent of row order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def deterministic_uniform(
    stream_name: str, key_cols: Sequence[str], seed: int
) -> Column:
    """Hash the key columns, stream name and seed to a uniform value in ``[0, 1)``.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Draws from
    different streams are independent, so one seed can be reused for every stage of a sampling design.
    """
    bits = shiftrightunsigned(xxhash64(*key_cols, lit(f"{stream_name}:{seed}")), 11)
    return bits / float(2**53)
