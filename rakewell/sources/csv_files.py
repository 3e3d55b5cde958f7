"""Read and write UTF-8 CSV with a header row, preserving arbitrary text. Nulls are stored as empty fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructType

from rakewell.functions.scalars import nan_to_null
from rakewell.session import CSV_LINE_BREAKS
from rakewell.sources.files import output_path
from rakewell.sources.tables import to_ddl

# Follow RFC 4180: escape quotes by doubling them, treat backslashes literally and preserve whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Multiline CSV files are not splittable, so keep each one small enough for a single task to read.
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as CSV to ``folder/name``, overwriting existing output, and read it back."""
    path = output_path(df.sparkSession, folder, name)
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    (
        df.withColumns({column: nan_to_null(column) for column in float_cols})
        .write.options(
            **_DIALECT,
            emptyValue="",
            timestampFormat=_TIMESTAMP,
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        .csv(path, mode="overwrite")
    )
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, failing if a header or value does not match ``schema``.

    Multiline files must each be read by a single task. If no values contain line breaks, set
    ``spark.rakewell.csvLineBreaks`` to false so that large files can be split.
    """
    options = {
        "multiLine": spark.conf.get(CSV_LINE_BREAKS, "true"),
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.options(**_DIALECT, **options).csv(path, schema=schema)


def read_declared_csv(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    """Read external CSV files with columns in any order. Columns not in ``column_types`` are read as strings."""
    header = spark.read.options(**_DIALECT, multiLine=True).csv(path).columns
    schema = {name: column_types.get(name, "string") for name in header}
    numeric_exprs = {
        name: _parse_number(name, data_type)
        for name, data_type in schema.items()
        if data_type in ("int", "bigint", "double")
    }
    return read_csv(
        spark, path, to_ddl(schema | dict.fromkeys(numeric_exprs, "string"))
    ).withColumns(numeric_exprs)


def _parse_number(name: str, data_type: str) -> Column:
    """Parse a numeric column, allowing for DataFrame libraries that write nulls as NaN and integers as 3.0."""
    raw_value = col(name)
    numeric_text = (
        raw_value if data_type == "double" else regexp_replace(raw_value, r"\.0+\z", "")
    )
    parse_error = raise_error(
        concat(lit(f"{name} must be of type {data_type}, but holds "), raw_value)
    )
    return when(
        lower(raw_value) != "nan",
        coalesce(numeric_text.try_cast(data_type), parse_error),
    )
