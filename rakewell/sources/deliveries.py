"""Validate raw lines from supplier CSV files against the interview record schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from rakewell.operators.ranking import get_latest_rows
from rakewell.sources.tables import RECORD_SCHEMA

LINE_KEY = ("delivery_id", "line_no")
HEADER = ",".join(RECORD_SCHEMA)

HEADER_LINE, ACCEPTED = "header", "accepted"
REJECTIONS = BAD_SHAPE, NO_ID, BAD_NUMBER = ("shape", "id", "number")

# Parse with a regex because Spark's CSV reader repairs stray and unclosed quotes, which must be
# reported. Possessive quantifiers keep matching linear, even for long free-text answers.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_NEXT_FIELD = rf"\G({_FIELD}),"
_NUMBER_PATTERNS = {
    "int": r"\A(?:NaN|-?[0-9]{1,9}(?:\.0)?)\z",
    "double": r"\A(?:NaN|[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?)\z",
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's validation ``outcome`` and typed fields. The fields are valid only for accepted lines.

    Line 1 is the header. Other lines are rejected with the first matching reason in ``REJECTIONS``:
    malformed CSV or wrong field count, missing id, or malformed number. Empty fields and NaN become
    null. Whitespace is not trimmed, and implausible values are left to the quality checks.
    """
    # Wrap the parsing in a generator so that downstream filters do not re-parse the line.
    parsed = lines.withColumn("_fields", explode(array(_parse_fields("raw_line"))))
    raw_fields = {
        name: expr(f"nullif(get(_fields, {index}), '')")
        for index, name in enumerate(RECORD_SCHEMA)
    }
    malformed_flags = array(
        *[
            ~raw_fields[name].rlike(_NUMBER_PATTERNS[dtype])
            for name, dtype in RECORD_SCHEMA.items()
            if dtype in _NUMBER_PATTERNS
        ]
    )
    outcome = (
        when(col("line_no") == 1, HEADER_LINE)
        .when(~array_size("_fields").eqNullSafe(len(RECORD_SCHEMA)), BAD_SHAPE)
        .when(raw_fields["respondent_id"].isNull(), NO_ID)
        .when(array_contains(malformed_flags, True), BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    typed_fields = {
        name: (
            nullif(raw_fields[name], lit("NaN")).try_cast("double").try_cast(dtype)
            if dtype in _NUMBER_PATTERNS
            else raw_fields[name]
        )
        for name, dtype in RECORD_SCHEMA.items()
    }
    return parsed.withColumns({"outcome": outcome, **typed_fields}).drop("_fields")


def get_accepted_records(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter(col("outcome") == ACCEPTED).select(
        *LINE_KEY, "wave_id", "received_at", *RECORD_SCHEMA
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest accepted record per interview, by received time, then delivery, then line number."""
    return get_latest_rows(
        records, ["wave_id", "respondent_id"], ["received_at", *LINE_KEY]
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection ``reason``."""
    rejected = validated_lines.filter(col("outcome").isin(*REJECTIONS))
    return rejected.select(
        *LINE_KEY, "wave_id", "received_at", "raw_line", col("outcome").alias("reason")
    )


def is_expected_header() -> Column:
    """Check that a line is line 1 and matches the expected header, allowing a leading byte-order mark."""
    return (col("line_no") == 1) & col("raw_line").isin(
        HEADER, "\N{BYTE ORDER MARK}" + HEADER
    )


def _parse_fields(line_col: str) -> Column:
    """Split a CSV line into unquoted fields, or return null if any part of it is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    tokens = regexp_extract_all(concat(line_col, lit(",")), lit(_NEXT_FIELD))
    unquoted_fields = when(
        array_join(tokens, ",") == col(line_col), transform(tokens, unquote)
    )
    return when(col(line_col).contains('"'), unquoted_fields).otherwise(
        split(line_col, ",")
    )
