import pytest

from rakewell.operators import quality


def collect_severities(results_df):
    return [row.severity for row in results_df.collect()]


def test_missingness_at_threshold_gets_lower_severity(spark):
    df = spark.range(100).selectExpr(
        *[f"if(id < {n}, NULL, 1) AS missing_{n}" for n in (5, 6, 15, 16)]
    )
    assert collect_severities(quality.check_missingness(df, df.columns)) == [
        "info",
        "warning",
        "warning",
        "error",
    ]


def test_range_check_is_inclusive_and_ignores_missing_values(spark):
    df = spark.sql("SELECT explode(array(0, 1, 5, 6, NULL, double('NaN'))) AS x")
    assert quality.check_ranges(df, {"x": (1, 5)}).collect() == [("x", 2, "error")]


def test_design_effect_severity_uses_rounded_value(spark):
    stats = spark.sql("SELECT explode(array(1.5D, 1.50004, 2, 2.0001, NULL)) AS deff")
    assert collect_severities(quality.check_weights(stats)) == [
        "pass",
        "pass",
        "warning",
        "error",
        "warning",
    ]


def test_margin_of_error_severity_uses_rounded_value(spark):
    stats = spark.sql("SELECT explode(array(0.04D, 0.04004, 0.0401, NULL)) AS moe_95")
    assert collect_severities(quality.check_moe(stats)) == [
        "pass",
        "pass",
        "warning",
        "warning",
    ]


def test_minimum_reportable_cell_size_is_fifty(spark):
    category_counts = spark.sql(
        "SELECT stack(3, 'a', 49, 'b', 50, NULL, 1) AS (category, n)"
    )
    assert quality.check_cell_sizes(category_counts).collect() == [("a", 49, "warning")]
