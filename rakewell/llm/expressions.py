"""Spark SQL helpers shared by several operators."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, call_function, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), body)[0]


def int_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, divisor)


def create_broadcast_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a lookup DataFrame with a broadcast hint. The caller must ensure it is small enough to broadcast."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    return broadcast(spark.createDataFrame(pa.table(columns, schema=arrow_schema)))
