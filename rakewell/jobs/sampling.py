"""Sampling jobs: draw a wave's sample from the panel by unequal-probability or quota sampling."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, expr, lit, try_element_at

from rakewell.functions.nested import nested_literal
from rakewell.functions.randomness import DEFAULT_SEED
from rakewell.jobs.weighting import read_target_table
from rakewell.operators import sampling
from rakewell.operators.calibration import composition_bias
from rakewell.operators.margins import Margins
from rakewell.operators.ranking import assign_ids
from rakewell.questionnaire import (
    BIAS_PRONE_VARIABLES,
    DEMOGRAPHICS,
    MEMBER_KEY,
    SELECTION_MULTIPLIERS,
    SELECTION_RATE,
)
from rakewell.session import run_concurrently, materialize
from rakewell.sources import csv_files, documents, tables

log = logging.getLogger(__name__)

SAMPLE = "sample"
RAKING_TARGETS = "pop_targets"
FULL_TARGETS = "pop_targets_full"
BIASED_CATEGORIES = "biased_categories"
UNFILLED_QUOTAS = "unfilled_quotas"

SAMPLE_SIZE = 1200


def run(
    spark: SparkSession,
    frame: str,
    targets: str,
    output: str,
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample members with unequal probabilities, downsample to ``size`` and assign respondent IDs.

    Writes the sample, its target margins with and without income, and the categories flagged as biased.
    If too few members are selected, all are kept and the shortfall is logged.
    """
    members = with_selection_probability(
        tables.read_parquet(spark, frame, "panel_members")
    )
    selected = sampling.poisson_sample(members, "sel_prob", MEMBER_KEY, seed).filter(
        "selected"
    )
    sampled = materialize(sampling.sample_exact(selected, size, MEMBER_KEY, seed))
    target_table = read_target_table(spark, targets)

    def write_sample() -> DataFrame:
        respondents = assign_ids(sampled, MEMBER_KEY, "respondent_id").select(
            "respondent_id", *MEMBER_KEY, *DEMOGRAPHICS, "sel_prob"
        )
        csv_files.write_csv(respondents, output, SAMPLE)
        return respondents

    def report_shortfall_and_bias() -> None:
        if (n_sampled := sampled.count()) < size:
            log.warning(
                "Only %d members were selected, %d short of the sample size",
                n_sampled,
                size - n_sampled,
            )
        biased = composition_bias(
            sampled, Margins.from_table(target_table).only(*BIAS_PRONE_VARIABLES)
        ).filter("flagged")
        if n_biased := csv_files.write_csv(biased, output, BIASED_CATEGORIES).count():
            log.warning(
                "The sample is far from its target in %d categories; see %s",
                n_biased,
                output,
            )

    sample, *_ = run_concurrently(
        spark,
        write_sample,
        partial(
            documents.write_targets,
            target_table,
            output,
            RAKING_TARGETS,
            exclude=["income"],
        ),
        partial(documents.write_targets, target_table, output, FULL_TARGETS),
        report_shortfall_and_bias,
    )
    return sample


def with_selection_probability(members: DataFrame) -> DataFrame:
    return members.withColumn(
        "sel_prob",
        sampling.inclusion_probability(SELECTION_RATE, SELECTION_MULTIPLIERS),
    )


def cell_quota(margins: Margins, size: int) -> Column:
    """Return the quota for each ``cell``: ``size`` times the product of its target shares, rounded up.

    The quota is null if any category is null or not in ``margins``.
    """
    share = lit(1.0)
    for variable, label in margins.labels().items():
        share *= try_element_at(
            nested_literal(margins.shares[variable], "map<string,double>"), label
        )
    return ceil(size * share)


def select_quota_sample(
    members: DataFrame,
    margins: Margins,
    size: int | Callable[[int], int],
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a quota sample, adding the cell's ``quota`` and ``available`` count and a ``selected`` flag to each member.

    ``size`` is the sample size, or a function that computes it from the member count. Members with a
    null or unknown category have no cell. Cells with fewer members than their quota, including empty
    cells, are written to a report under ``output``.
    """
    spark = members.sparkSession
    sampler = sampling.QuotaSampler(margins.locate(members), MEMBER_KEY, ["cell"], seed)
    quota = cell_quota(margins, size(sampler.frame_rows()) if callable(size) else size)

    def report_unfilled() -> None:
        grid = (
            spark.range(margins.grid_size)
            .toDF("cell")
            .join(sampler.supply(), "cell", "left")
            .fillna(0)
        )
        unfilled = grid.withColumns({**margins.labels(), "quota": quota}).filter(
            "available < quota"
        )
        if n_unfilled := csv_files.write_csv(
            unfilled.drop("cell"), output, UNFILLED_QUOTAS
        ).count():
            log.warning(
                "%d cells cannot fill their quota; see %s/%s",
                n_unfilled,
                output,
                UNFILLED_QUOTAS,
            )

    with_selection, _ = run_concurrently(
        spark, partial(sampler.fill, quota), report_unfilled
    )
    return with_selection.withColumn(
        "available", expr("nvl2(quota, available, NULL)")
    ).drop("cell")
