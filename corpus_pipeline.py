"""Transform raw documents into packed training sequences in five stages.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns,
regardless of column names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, struct

from rakewell.llm.documents import read_corpus_table, unpack_rows
from rakewell.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    has_letter,
    identify_languages,
)
from rakewell.llm.line_templates import drop_recurring_lines
from rakewell.llm.mixing import mix_sources, compute_temperature_weights
from rakewell.llm.near_dedup import cluster_near_duplicates
from rakewell.llm.packing import assemble_sequences, pack_pieces
from rakewell.llm.piece_lattice import Vocabulary
from rakewell.llm.queries import LANGUAGE_VOCABULARY, TRAINING_TOKENIZER
from rakewell.llm.staging import keep
from rakewell.llm.tokens import tokenize_into_pieces, get_vocabulary_path
from rakewell.session import build_session
from rakewell.sources.tables import write_table

MIN_LANGUAGE_SCORE = 0.65
# Midpoint between the fit of a model with no known words and the fit of a language to its own texts.
MIN_LANGUAGE_FIT = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or are not confidently in a corpus language.

    The model is trained on rows with a ``lang`` label, and missing labels are filled with its predictions.
    If no rows are labelled, all texts containing a letter are kept. Duplicate rows get the same result.
    """
    model = fit_language_model(
        docs, Vocabulary.from_rank_file(get_vocabulary_path(LANGUAGE_VOCABULARY))
    )
    if not model.languages:
        return docs.filter(has_letter())
    predictions = identify_languages(
        _select_inputs_with_row(docs, "text"), model, MIN_LANGUAGE_FIT
    )
    accepted = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return unpack_rows(accepted, {"lang": coalesce("row.lang", "lang_pred")})


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, update ``n_chars``, and drop documents that contained only boilerplate.

    Texts that were already null or empty are unchanged. Duplicate rows get the same result.
    """
    cleaned = drop_recurring_lines(_select_inputs_with_row(docs, "doc_id", "text"))
    remaining = cleaned.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return unpack_rows(
        remaining, {"text": col("text"), "n_chars": char_length("text").cast("long")}
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, dropping its exact duplicates too.

    Null ids sort last. Null and empty texts form a single cluster.
    """
    deduplicated = cluster_near_duplicates(
        _select_inputs_with_row(docs, "doc_id", "text")
    ).filter("kept")
    return deduplicated.select("row.*")


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources while keeping small sources in full.

    A null source is treated as its own source. All rows are counted, including duplicates and rows with nulls.
    """
    mixed = mix_sources(
        _select_inputs_with_row(docs, "doc_id", "text", "source"),
        compute_temperature_weights(docs),
    )
    return mixed.filter("selected").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and return their token ids and positions in 2,048-token sequences.

    A null or empty text yields one piece containing only the end token id. Only ``doc_id`` and ``text`` are read.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, get_vocabulary_path(TRAINING_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs


def _select_inputs_with_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns, plus all columns in a ``row`` struct so its output cannot overwrite them."""
    return docs.select(*input_cols, struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to write the table sequences under"
    )
    args = parser.parse_args()
    write_table(
        assemble_sequences(run(build_session(), args.data_dir)),
        args.output,
        "sequences",
    )


if __name__ == "__main__":
    main()
