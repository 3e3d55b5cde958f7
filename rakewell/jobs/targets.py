"""Population margin jobs: load and validate upstream target files, and derive margins from population counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_min,
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    map_values,
    size,
)

from rakewell.functions.nested import explode_structs, make_struct
from rakewell.operators.margins import MAX_CATEGORIES, Margins
from rakewell.operators.tabulate import levels, target_shares
from rakewell.questionnaire import RAKING_VARIABLES
from rakewell.session import collect_bounded, materialize
from rakewell.sources import documents, tables

QUARANTINE = "unreadable_target_files"
AREA_TARGETS = "area_targets"

SUM_TOLERANCE = 1e-6


def load_files(target_files: DataFrame, output: str) -> DataFrame:
    """Parse target documents into a long-format table, quarantining malformed ones with their ``file_id``."""
    parsed = materialize(
        documents.parse_targets(target_files).withColumn(
            "body", expr("nvl2(targets, NULL, body)")
        )
    )
    tables.write_table(
        parsed.filter("targets IS NULL").select("file_id", "body"), output, QUARANTINE
    )
    return documents.flatten_targets(parsed, ["file_id"])


def check_files(
    target_files: DataFrame, required_variables: Sequence[str] = RAKING_VARIABLES
) -> DataFrame:
    """Validate each target document.

    A document is ``usable`` if it parses, has all required variables, and each variable's shares are
    non-negative and sum to 1.
    """

    def is_distribution(shares: Column) -> Column:
        values = map_values(shares)
        total = aggregate(values, lit(0.0), lambda acc, share: acc + share)
        return coalesce(
            (array_min(values) >= 0) & (F.abs(total - 1) <= SUM_TOLERANCE), lit(False)
        )

    share_maps = map_values("targets")
    check_results = documents.parse_targets(target_files).select(
        "file_id",
        isnotnull("targets").alias("readable"),
        array_size(share_maps).alias("n_vars"),
        aggregate(share_maps, lit(0), lambda acc, shares: acc + size(shares)).alias(
            "n_categories"
        ),
        array_size(F.filter(share_maps, lambda shares: ~is_distribution(shares))).alias(
            "n_bad_vars"
        ),
        array_size(
            array_except(lit(list(required_variables)), map_keys("targets"))
        ).alias("n_missing_vars"),
    )
    return check_results.withColumn(
        "usable", expr("readable AND n_bad_vars = 0 AND n_missing_vars = 0")
    )


def write_area_documents(
    population: DataFrame, margins: Margins, output: str
) -> DataFrame:
    """Write target documents for each populated area and read them back in long format.

    Each area gets a ``full`` document and a ``raking`` document that excludes income.
    ``margins`` defines the variables and categories and their order.
    """
    shares = target_shares(
        population.filter("persons > 0"), margins, ["area_id"], frequency="persons"
    )
    area_targets = documents.build_target_documents(
        shares.withColumn("pop_share", col("raw_share")), ["area_id"]
    )
    variants = [
        make_struct(doc_name="full", targets=col("targets")),
        make_struct(
            doc_name="raking",
            targets=map_filter("targets", lambda variable, _: variable != "income"),
        ),
    ]
    written = documents.write_reports(
        area_targets.select("area_id", explode_structs(variants)), output, AREA_TARGETS
    )
    return documents.flatten_targets(written, ["area_id", "doc_name"])


def margins_from_population_counts(
    population: DataFrame, variables: Sequence[str]
) -> Margins:
    """Compute each category's share of the total population, omitting empty categories."""
    counts = levels(population, variables, frequency="persons").filter("n > 0")
    rows = sorted(collect_bounded(counts, MAX_CATEGORIES, "population categories"))
    total_population = sum(row.n for row in rows if row.var_name == variables[0])
    shares: dict[str, dict[str, float]] = {variable: {} for variable in variables}
    for row in rows:
        shares[row.var_name][row.category] = row.n / total_population
    return Margins(shares)
