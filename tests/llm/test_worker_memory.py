"""Test that text operators use one Python worker per task and release its memory afterwards."""

import random

import pyarrow as pa

import corpus_pipeline
from rakewell.llm import worker_memory
from tests.llm.corpora import generate_language_text


def test_language_filter_evaluates_udf_once(spark, capsys):
    # The texts and their languages are synthetic.
    rng = random.Random(0)
    rows = [
        (index, generate_language_text(rng, 40, lang), lang)
        for index, lang in enumerate(["aa", "bb"] * 10)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    corpus_pipeline.keep_known_languages(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_memory_is_released_after_batch_function_frees_its_buffers(monkeypatch):
    allocated_at_release = []
    monkeypatch.setattr(
        worker_memory,
        "release_memory",
        lambda: allocated_at_release.append(pa.total_allocated_bytes()),
    )

    def process_batches(batches):
        scratch = pa.allocate_buffer(1 << 26)
        yield from (batch[: scratch.size] for batch in batches)

    batches = [pa.record_batch({"n": [1, 2]})]
    baseline_bytes = pa.total_allocated_bytes()
    assert (
        list(worker_memory.with_memory_release(process_batches)(iter(batches)))
        == batches
    )
    (allocated_bytes,) = allocated_at_release
    assert allocated_bytes < baseline_bytes + (1 << 26)
