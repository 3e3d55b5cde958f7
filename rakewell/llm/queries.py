"""Predefined queries over a directory of corpus tables. Each applies one operator to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from rakewell.llm.capture_index import index_captures
from rakewell.llm.documents import KEY_COLUMNS, held_out, key_columns, read_corpus_table
from rakewell.llm.exact_dedup import StreamingDeduplicator
from rakewell.llm.language_id import fit_language_model, identify_languages
from rakewell.llm.line_templates import drop_recurring_lines
from rakewell.llm.mixing import mix_sources, compute_temperature_weights
from rakewell.llm.near_dedup import cluster_near_duplicates
from rakewell.llm.packing import pack_pieces
from rakewell.llm.piece_lattice import Vocabulary
from rakewell.llm.suffix_dedup import remove_duplicate_substrings
from rakewell.llm.tokens import tokenize_into_pieces, get_vocabulary_path
from rakewell.llm.toxicity import fit_toxicity, score_toxicity
from rakewell.llm.warc import read_archives, write_archives
from rakewell.llm.winnowing import with_fingerprints
from rakewell.session import new_scratch_path
from rakewell.sources.tables import table_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# DuckDB equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY text)
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that also start earlier in the corpus."""
    return remove_duplicate_substrings(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document piece in 2,048-token training sequences."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, sf_dir), get_vocabulary_path(TRAINING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 25% holdout set."""
    docs = read_corpus_table(spark, sf_dir)
    model = fit_language_model(
        docs.filter(~held_out()),
        Vocabulary.from_rank_file(get_vocabulary_path(LANGUAGE_VOCABULARY)),
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's calibrated toxicity score using a model trained without the 25% holdout set."""
    docs = read_corpus_table(spark, sf_dir).select("doc_id", "text")
    model = fit_toxicity(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document after removing lines whose template recurs in the corpus."""
    return drop_recurring_lines(read_corpus_table(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_corpus_table(spark, sf_dir)).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def capture_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and index the captures by URL key and timestamp."""
    manifest = write_archives(
        read_corpus_table(spark, sf_dir, "pages"), new_scratch_path(spark, "archives")
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    index = index_captures(read_archives(manifest, with_payload=False))
    return index.select(
        *record_columns, "url_key", "timestamp", "position", "capture_no"
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprint (selected hashes and positions) for detecting shared passages."""
    return with_fingerprints(read_corpus_table(spark, sf_dir)).select(
        "doc_id", "fingerprint"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    deduplicator = StreamingDeduplicator(
        spark,
        table_path(sf_dir, "documents"),
        new_scratch_path(spark, "exact-duplicates"),
    )
    return deduplicator.catch_up().select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in an evenly interleaved mix that downsamples the largest sources."""
    docs = read_corpus_table(spark, sf_dir)
    return mix_sources(
        docs.select("doc_id", "source", *key_columns()),
        compute_temperature_weights(docs),
        key=KEY_COLUMNS,
    ).drop(*KEY_COLUMNS)
