import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import left, lit

from rakewell.llm.exact_dedup import StreamingDeduplicator
from rakewell.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from rakewell.sources import files
from tests.comparing import assert_same_rows


def write_documents(path, rows):
    path.parent.mkdir(exist_ok=True)
    ids, texts = list(zip(*rows)) or [(), ()]
    conflicting_columns = {
        name: pa.array(["mine"] * len(ids), pa.string())
        for name in ("digest", "document", "_metadata")
    }
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns | conflicting_columns), path)


def expected_dedup_decisions(groups):
    """Return the expected decisions for duplicate groups, each of which lists its retained row first."""
    return Counter(
        (row[0], rows[0][0], len(rows), index == 0)
        for rows in groups
        for index, row in enumerate(rows)
    )


def test_edge_case_rows(spark, tmp_path):
    long_text = "word " * 500_000
    groups = [
        [(1, "a b"), (7, "a \t\r\n\v\f b"), (None, "a\nb")],
        [(2, " a b")],
        [(3, "a\xa0b")],
        [(4, None), (5, "")],
        [(6, "twice"), (6, "twice")],
        [(6, "same id")],
        [(None, "no id")],
        [(8, long_text + "x"), (10, long_text + " x")],
        [(9, long_text + "y")],
    ]
    write_documents(tmp_path / "in box" / "0.parquet", sum(groups, [])[::-1])
    result = (
        StreamingDeduplicator(spark, str(tmp_path / "in box"), str(tmp_path / "out"))
        .catch_up()
        .collect()
    )
    assert Counter(row[:4] for row in result) == expected_dedup_decisions(groups)
    assert {row.digest for row in result if row.keep_id == 1} == {
        hashlib.sha256(b"a b").hexdigest()
    }


def test_state_survives_restart_and_hash_collisions_do_not_merge_texts(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    deduplicator = StreamingDeduplicator(
        spark, str(input_dir), str(tmp_path / "out"), lambda text: left(text, lit(1))
    )
    write_documents(
        input_dir / "0.parquet", [(5, "apple"), (6, "apricot"), (7, "berry")]
    )
    deduplicator.start().awaitTermination()
    original_publish = files.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise RuntimeError("stopped")

    write_documents(
        input_dir / "1.parquet",
        [(1, "apricot"), (8, "apple"), (2, "berry"), (9, "avocado")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "publish", publish_then_fail)
        deduplicator.catch_up()

    result = deduplicator.catch_up().collect()
    assert Counter(row[:4] for row in result) == expected_dedup_decisions(
        [[(5,), (8,)], [(1,), (6,)], [(2,), (7,)], [(9,)]]
    )
    assert {row.first_seen_id for row in result if row.keep_id == 2} == {7}
    assert list((tmp_path / "out" / "checkpoint" / "state").rglob("*.changelog"))

    write_documents(input_dir / "0.parquet", [])
    write_documents(input_dir / "2.parquet", [(10, "apple")])
    with pytest.raises(StreamingQueryException, match="no longer where they arrived"):
        deduplicator.catch_up()


def test_empty_table(spark, tmp_path):
    write_documents(tmp_path / "empty.parquet", [])
    assert (
        StreamingDeduplicator(
            spark, str(tmp_path / "empty.parquet"), str(tmp_path / "out")
        )
        .catch_up()
        .isEmpty()
    )


def test_query_matches_reference_sql(spark, medium):
    assert_same_rows(
        exact_duplicates(spark, medium.folder), medium.query(EXACT_DUPLICATES_SQL)
    )
