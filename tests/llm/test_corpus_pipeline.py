import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif, regexp_count

import corpus_pipeline
from rakewell.llm.staging import keep
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    generate_language_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "\nkata tuki 2024 naka"


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    languages = ["aa", "bb"] * 50
    bodies = [generate_language_text(rng, 80, lang) for lang in languages]
    clean = [
        (n, bodies[n] + FOOTER, lang, "hot" if n < 80 else f"s{n % 2}", 0)
        for n, lang in enumerate(languages)
    ]
    clean += [(None, generate_language_text(rng, 9_000, "aa"), None, None, None)]
    without_letters = [
        (200, None, "aa", "hot", None),
        (201, "", None, "hot", 0),
        (202, "1 2 3", "bb", "hot", 5),
    ]
    only_boilerplate = [(300, FOOTER, "aa", "hot", 0)]
    near_duplicates = [(400, bodies[2] + " kaki", "aa", "s0", 0), clean[5]]
    docs = table(
        spark, clean + without_letters + only_boilerplate + near_duplicates, SCHEMA
    )
    docs = with_conflicting_columns(docs, "score", "kept", "selected", "n_dropped")
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = keep(stage(spark, docs, ""), name)
        outputs[name] = docs.collect()

    def count_by_id(rows):
        return Counter(row[0] for row in rows)

    assert count_by_id(outputs["language_id"]) == count_by_id(
        clean + only_boilerplate + near_duplicates
    )
    assert [row.lang for row in outputs["language_id"] if row.doc_id is None] == ["aa"]
    assert count_by_id(outputs["line_dedup"]) == count_by_id(clean + near_duplicates)
    assert [row.doc_id for row in outputs["line_dedup"] if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert count_by_id(outputs["near_dedup"]) == count_by_id(clean)
    source_counts = Counter(row.source for row in outputs["source_mixing"])
    assert 40 < source_counts.pop("hot") < 80 and source_counts == {
        "s0": 10,
        "s1": 10,
        None: 1,
    }
    assert_conflicting_columns_preserved(outputs["source_mixing"])
    assert {
        (row.score, row.kept, row.selected) for row in outputs["source_mixing"]
    } == {("mine",) * 3}
    assert count_by_id(
        row for row in outputs["packing"] if row.piece == 0
    ) == count_by_id(outputs["source_mixing"])


@pytest.mark.parametrize("languages", [["aa"], ["aa", "bb"]])
def test_drops_long_texts_in_unknown_languages(spark, languages):
    rng = random.Random(0)
    labeled = [(generate_language_text(rng, 80, lang), lang) for lang in languages * 30]
    unlabeled = [
        (generate_language_text(rng, length, lang), None)
        for lang in languages
        for length in (3, 30, 3_000)
    ]
    # The appended key is a dummy test value.
    unlabeled += [(f"{generate_language_text(rng, 8, 'aa')} QXZ7JW", None)]
    # Synthetic out-of-distribution texts: a language with no labeled rows, random letters, and shuffled characters.
    shuffled_text = "".join(
        rng.sample(text := generate_language_text(rng, 2_000, "aa"), len(text))
    )
    unknown = [
        (generate_language_text(rng, 2_000, "cc"), None),
        (generate_text(rng, 2_000), None),
        (shuffled_text, None),
    ]
    rows = [
        (n, text, lang, "web", len(text))
        for n, (text, lang) in enumerate(labeled + unlabeled + unknown)
    ]
    result = corpus_pipeline.keep_known_languages(
        spark, table(spark, rows, SCHEMA), ""
    ).collect()
    assert sorted(row.doc_id for row in result) == list(range(len(labeled + unlabeled)))


def test_drops_unknown_language_similar_to_known_languages(spark, medium):
    docs = spark.read.parquet(medium.path("documents")).filter(
        regexp_count("text", lit(r"\p{L}")) > 1_000
    )
    docs = docs.withColumns({"truth": col("lang"), "lang": nullif("lang", lit("de"))})
    expected = Counter(row.truth for row in docs.select("truth").collect())
    result = (
        corpus_pipeline.keep_known_languages(spark, docs, "").select("truth").collect()
    )
    assert expected.pop("de") > 20
    assert Counter(row.truth for row in result) == expected


def test_empty_table(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and "sequence_id" in packed.columns
