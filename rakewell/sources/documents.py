"""Read and write population margins and reports as nested JSON. Multi-document files use JSON Lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    endswith,
    explode,
    expr,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    map_values,
    posexplode,
    raise_error,
    rtrim,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from rakewell.functions.nested import collect_ordered_map
from rakewell.functions.scalars import ColumnOrName, nan_to_null, reported
from rakewell.sources.files import output_path

_TARGETS_SCHEMA = "map<string,map<string,double>>"

# Weight report schema: integer counts, trim bounds, summary statistics and the support struct.
_COUNT_TYPES = {"n": "bigint", "iters": "int", "n_trimmed": "bigint"}
_BOUND_FIELDS = ("trim_lo", "trim_hi")
_STAT_FIELDS = ("deff", "eff_n", "weight_min", "weight_max", "weight_std")
_SUPPORT_FIELDS = ("unweighted", "weighted", "true_pop", "moe_95")
WEIGHT_REPORT_SCHEMA = ", ".join(
    [
        *(f"{name} {dtype}" for name, dtype in _COUNT_TYPES.items()),
        "trim_range array<double>",
        *(f"{name} double" for name in _STAT_FIELDS),
        f"support struct<{', '.join(f'{name}: double' for name in _SUPPORT_FIELDS)}>",
    ]
)


def write_reports(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write each row as a JSON document under ``folder/name``, including null fields, and read them back."""
    path = output_path(df.sparkSession, folder, name)
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return read_reports(df.sparkSession, path, df.schema)


def read_reports(
    spark: SparkSession, path: str, schema: StructType | str, one_per_file: bool = False
) -> DataFrame:
    """Read JSON documents with an explicit schema. Multiline documents require ``one_per_file``."""
    return spark.read.json(path, schema=schema, multiLine=one_per_file, mode="FAILFAST")


def parse_targets(documents: DataFrame) -> DataFrame:
    """Parse ``body`` into ``targets``, an ordered map of variable to category to population share.

    ``targets`` is null unless the body is a complete JSON object of objects with numeric or null values.
    """
    parsed = documents.withColumn(
        "targets",
        explode(array(_parse_json_strict("body", _TARGETS_SCHEMA, allow_nan=False))),
    )
    return parsed.withColumn(
        "targets", when(forall(map_values("targets"), isnotnull), col("targets"))
    )


def flatten_targets(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flatten ``targets`` to one row per category, with its positions in the document."""
    variables = documents.select(
        *by, posexplode("targets").alias("var_pos", "var_name", "shares")
    )
    categories = posexplode("shares").alias("cat_pos", "category", "pop_share")
    return variables.select(*by, "var_pos", "var_name", categories)


def build_target_documents(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one ordered ``targets`` map per ``by`` group. This is the inverse of ``flatten_targets``."""
    shares = collect_ordered_map("category", "pop_share", "cat_pos").alias("shares")
    variables = rows.groupBy(*by, "var_pos", "var_name").agg(shares)
    return variables.groupBy(*by).agg(
        collect_ordered_map("var_name", "shares", "var_pos").alias("targets")
    )


def read_targets(spark: SparkSession, path: str) -> DataFrame:
    """Read the margins in one JSON file as a long-format table, failing if the document is invalid."""
    documents = parse_targets(spark.read.text(path, wholetext=True).toDF("body"))
    parse_error = raise_error(
        lit(f"{path} is not a JSON object of variables, categories and shares")
    )
    return flatten_targets(
        documents.withColumn("targets", coalesce("targets", parse_error))
    )


def write_targets(
    rows: DataFrame, folder: str, name: str, exclude: Sequence[str] = ()
) -> None:
    """Write a long-format table of margins as one JSON document that ``read_targets`` can load."""
    document = build_target_documents(rows.filter(~col("var_name").isin(list(exclude))))
    document.select(to_json("targets")).write.mode("overwrite").text(
        output_path(rows.sparkSession, folder, name)
    )


def build_weight_reports(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Round flat weight statistics and nest them to match ``WEIGHT_REPORT_SCHEMA``."""
    return stats.select(
        *by,
        *_COUNT_TYPES,
        array(*map(reported, _BOUND_FIELDS)).alias("trim_range"),
        *map(reported, _STAT_FIELDS),
        struct(*map(reported, _SUPPORT_FIELDS)).alias("support"),
    )


def parse_weight_reports(documents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Parse the JSON in ``body`` into flat weight statistics. Missing, null and NaN values become null.

    If the body is not a complete JSON object, ``readable`` is false and all statistics are null.
    """
    is_readable = _parse_json_strict(
        "body", "struct<n:string>", allow_nan=True
    ).isNotNull()
    parsed = struct(
        is_readable.alias("readable"),
        from_json("body", WEIGHT_REPORT_SCHEMA).alias("report"),
    )
    reports = documents.select(*by, inline(array(parsed))).withColumn(
        "report", expr("if(readable, report, NULL)")
    )
    return reports.select(
        *by,
        "readable",
        *[f"report.{name}" for name in _COUNT_TYPES],
        *[
            nan_to_null(get("report.trim_range", index)).alias(name)
            for index, name in enumerate(_BOUND_FIELDS)
        ],
        *[nan_to_null(f"report.{name}").alias(name) for name in _STAT_FIELDS],
        *[
            nan_to_null(f"report.support.{name}").alias(name)
            for name in _SUPPORT_FIELDS
        ],
    )


def _parse_json_strict(body: ColumnOrName, data_type: str, allow_nan: bool) -> Column:
    """Parse ``body`` as strict JSON, returning null if it is invalid.

    ``from_json`` ignores trailing content after the first value. To detect it, wrap the body in an array
    and check that it yields exactly one element and that an appended sentinel element is also parsed.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    values = from_json(concat(lit("["), body, lit("]")), f"array<{data_type}>", options)
    with_sentinel = from_json(
        concat(lit("["), body, lit(",{}]")), "array<struct<_:string>>", options
    )
    ends_with_brace = endswith(rtrim(body, lit(" \t\r\n")), lit("}"))
    return when(
        (array_size(values) == 1) & (array_size(with_sentinel) == 2) & ends_with_brace,
        get(values, 0),
    )
