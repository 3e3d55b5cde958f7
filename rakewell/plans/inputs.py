"""Input datasets and margins shared by several queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rakewell.functions.scalars import is_usable_weight
from rakewell.jobs.weighting import compute_weight_statistics, weighted_cells
from rakewell.operators.joins import join_lookup
from rakewell.operators.margins import Margins
from rakewell.operators.metrics import ensemble_mean
from rakewell.operators.raking import rake
from rakewell.questionnaire import MEMBER_KEY, RAKING_VARIABLES, SUPPORT, WAVE_KEY
from rakewell.sources.tables import read_margins, read_table


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def read_raking_margins(spark: SparkSession, data_dir: str) -> Margins:
    return read_margins(spark, data_dir).only(*RAKING_VARIABLES)


def raked_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses with their raked and trimmed ``weight``."""
    return rake(
        responses(spark, data_dir), read_raking_margins(spark, data_dir), WAVE_KEY
    )


def wave_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-wave statistics after raking and trimming."""
    return compute_weight_statistics(
        weighted_cells(responses(spark, data_dir), read_raking_margins(spark, data_dir))
    )


def supplier_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the responses whose ``base_weight`` is finite and positive."""
    return responses(spark, data_dir).filter(is_usable_weight("base_weight"))


def filter_answered(df: DataFrame) -> DataFrame:
    """Keep rows with a yes or no answer to the policy question."""
    return df.filter(col(SUPPORT).isin(0, 1))


def read_supplier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read supplier scores for members with both scores in [0, 1], and add their ``ensemble`` mean."""
    scores = read_table(spark, data_dir, "member_scores").filter(
        "score_a BETWEEN 0 AND 1 AND score_b BETWEEN 0 AND 1"
    )
    return scores.withColumn("ensemble", ensemble_mean("score_a", "score_b"))


def join_supplier_scores(df: DataFrame, data_dir: str) -> DataFrame:
    """Inner-join ``df`` to ``read_supplier_scores`` on the member key. A member may have any number of rows."""
    return join_lookup(
        df.filter("person_id IS NOT NULL"),
        read_supplier_scores(df.sparkSession, data_dir),
        MEMBER_KEY,
        "inner",
    )
