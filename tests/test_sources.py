import json
import math
from datetime import UTC, datetime
from itertools import cycle, product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, isnotnull, lit, spark_partition_id

from rakewell.session import CSV_LINE_BREAKS, configured
from rakewell.sources import csv_files, deliveries, documents, files
from rakewell.sources.stored_table import StoredTable, build_pushdown_filter
from tests.comparing import assert_same_rows

# Synthetic data: every short string of the characters that CSV dialects handle differently.
TRICKY_CHARACTERS = " ,\"\\\n\r\t#\0'aé\N{BYTE ORDER MARK}\U0001f4b8"
TRICKY_TEXTS = [
    "".join(chars)
    for length in (1, 2, 3, 4)
    for chars in product(TRICKY_CHARACTERS, repeat=length)
]


def test_csv_round_trip_is_exact(spark, tmp_path):
    timestamp = datetime(2025, 3, 1, 2, 3, 4, 567891, UTC)
    numbers = cycle(
        [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, -math.inf, None]
    )
    table = pa.Table.from_pylist(
        [
            {"first": text, "x": next(numbers), "at": timestamp, "last": text}
            for text in TRICKY_TEXTS
        ]
    )
    written_df = csv_files.write_csv(
        spark.createDataFrame(table), str(tmp_path), "table"
    )
    assert_same_rows(written_df, table, tolerance=0)


def test_csv_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "table.csv").write_text("a,b\n1,many\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, str(tmp_path), "a int, b int").collect()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, str(tmp_path), "b int, a string").collect()
    assert csv_files.read_declared_csv(
        spark, str(tmp_path), {"z": "int", "a": "int"}
    ).collect() == [(1, "many")]


def test_read_declared_csv_parses_numeric_formats_from_other_tools(spark, tmp_path):
    (tmp_path / "table.csv").write_text(
        "code,share,id\n3.0,nan,9007199254740993\nNaN,1e-1,\n"
    )
    df = csv_files.read_declared_csv(
        spark, str(tmp_path), {"code": "int", "share": "double", "id": "bigint"}
    )
    assert df.collect() == [(3, None, 2**53 + 1), (None, 0.1, None)]
    with pytest.raises(Exception, match="share must be of type int, but holds 1e-1"):
        csv_files.read_declared_csv(spark, str(tmp_path), {"share": "int"}).collect()


def test_csv_without_multiline_values_is_splittable(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "id\n" + "".join(f"{i}\n" for i in range(20_000))
    )
    with configured(
        spark, {CSV_LINE_BREAKS: "false", "spark.sql.files.maxPartitionBytes": "32k"}
    ):
        df = csv_files.read_csv(spark, str(tmp_path), "id int")
        assert (
            df.select(spark_partition_id()).distinct().count() > 1
            and df.distinct().count() == 20_000
        )


def test_writer_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "by_hand.csv").write_text("id\n1\n")
    with pytest.raises(FileExistsError):
        csv_files.write_csv(spark.range(1), str(tmp_path), "table")
    assert (tmp_path / "table" / "by_hand.csv").exists()


@pytest.mark.parametrize(
    "name", ["a.csv", "z.csv", "part-two.csv", "_notes", "inner/by_hand.csv"]
)
def test_writer_detects_unmanaged_file_among_part_files(spark, tmp_path, name):
    csv_files.write_csv(spark.range(0, 8, 1, 8), str(tmp_path), "table")
    unmanaged_file = tmp_path / "table" / name
    unmanaged_file.parent.mkdir(exist_ok=True)
    unmanaged_file.write_text("id\n1\n")
    with pytest.raises(FileExistsError):
        csv_files.write_csv(spark.range(1), str(tmp_path), "table")
    assert unmanaged_file.exists()


def test_json_with_trailing_content_is_unreadable(spark):
    # These malformed documents are synthetic.
    readable_by_suffix = {
        "": True,
        "] junk }": False,
        ",{}] junk }": False,
        ",{}": False,
    }
    raw_df = spark.createDataFrame(
        [(suffix, '{"age":{"a":1}}' + suffix) for suffix in readable_by_suffix],
        ["ending", "body"],
    )
    targets_df = documents.parse_targets(raw_df).withColumn(
        "readable", isnotnull("targets")
    )
    for parsed_df in (documents.parse_weight_reports(raw_df, ["ending"]), targets_df):
        assert (
            dict(parsed_df.select("ending", "readable").collect()) == readable_by_suffix
        )


def test_line_is_rejected_by_first_failing_check(spark):
    # These malformed lines are synthetic.
    outcomes = {
        ",,,,,,,many": "shape",
        'R1,,,,,,,1,"open,1,1,0.5': "shape",
        ",,,,,,,many,,,,": "id",
        "R1,,,,,,,many,,,,": "number",
        'R1, a ,,,,,,1.0,"say ""x"", \\",NaN,-9,1e-1': "accepted",
    }
    lines = spark.createDataFrame(
        pa.table({"line_no": [2] * len(outcomes), "raw_line": list(outcomes)})
    )
    validated_rows = deliveries.validate_lines(lines).collect()
    assert {row.raw_line: row.outcome for row in validated_rows} == outcomes
    assert validated_rows[-1][-12:] == (
        "R1",
        " a ",
        None,
        None,
        None,
        None,
        None,
        1,
        'say "x", \\',
        None,
        -9,
        0.1,
    )


def test_margins_preserve_json_key_order(spark, tmp_path):
    (tmp_path / "in.json").write_text(
        json.dumps(
            {"z": {"b–": 0.4, "a": 0.6}, "skip": {"k": 1}, "m": {"k": 1}}, indent=2
        )
    )
    documents.write_targets(
        documents.read_targets(spark, str(tmp_path / "in.json")),
        str(tmp_path),
        "out",
        ["skip"],
    )
    rows = documents.read_targets(spark, str(tmp_path / "out")).collect()
    assert rows == [
        (0, "z", 0, "b–", 0.4),
        (0, "z", 1, "a", 0.6),
        (1, "m", 0, "k", 1.0),
    ]


def test_truncated_margins_file_raises(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"age": {"a": 1}')
    with pytest.raises(Exception, match="is not a JSON object"):
        documents.read_targets(spark, str(tmp_path)).collect()


def test_multiline_json_report_is_read_with_schema(spark, tmp_path):
    (tmp_path / "stats.json").write_text(
        json.dumps({"deff": 1.6, "support": {"moe_95": 0.03}, "other": 1}, indent=2)
    )
    report = documents.read_reports(
        spark, str(tmp_path), documents.WEIGHT_REPORT_SCHEMA, one_per_file=True
    ).first()
    assert (report.deff, report.support.moe_95, report.n) == (1.6, 0.03, None)


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path), ["key"])
        table.update(
            spark.sql("VALUES (1, 'a'), (1, 'b'), (2, 'c'), (3, 'd') AS t(key, value)")
        )
        return table

    @pytest.fixture
    def change(self, spark):
        return spark.sql("VALUES (1, 'new'), (4, 'added') AS t(key, value)")

    @staticmethod
    def values(df):
        return sorted(row.value for row in df.collect())

    def test_update_upserts_and_deletes_by_key(self, spark, table, change):
        table.update(change, removed=spark.sql("VALUES (1), (3) AS t(key)"))
        assert self.values(table.read()) == ["added", "c", "new"]
        assert self.values(table.read(before=1)) == ["a", "b", "c", "d"]
        assert self.values(
            table.read_matching(spark.sql("VALUES (1), (3) AS t(key)"))
        ) == ["new"]

    def test_committed_version_is_not_rewritten(self, table, change):
        table.update(change, version=0)
        assert self.values(table.read()) == ["a", "b", "c", "d"]

    def test_uncommitted_update_leaves_table_unchanged(
        self, table, change, monkeypatch
    ):
        with monkeypatch.context() as patch:
            patch.setattr(files, "create_marker", lambda *_: None)
            table.update(change.withColumn("value", lit("lost")))
        assert self.values(table.read()) == ["a", "b", "c", "d"]
        table.update(change)
        assert self.values(table.read()) == ["added", "c", "d", "new"]

    def test_compaction_preserves_rows_and_supersedes_old_files(self, table, change):
        table.update(change)
        table.compact()
        table.update(change.filter("key = 4").withColumn("value", lit("again")))
        assert self.values(table.read()) == ["again", "c", "d", "new"]
        assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
            "snapshot-1",
            "update-2",
        }

    def test_partial_compaction_preserves_older_files_and_deletes(
        self, spark, table, change
    ):
        table.update(change, removed=spark.sql("VALUES (3) AS t(key)"))
        table.update(change.filter("key = 4").withColumn("value", lit("again")))
        table.compact(since=1)
        assert self.values(table.read()) == ["again", "c", "new"]
        assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
            "update-0",
            "updates-1-2",
        }

    def test_expire_removes_only_superseded_folders_written_by_same_instance(
        self, spark, table, change, tmp_path
    ):
        restarted = StoredTable(spark, str(tmp_path), ["key"])
        restarted.update(change)
        restarted.compact()
        restarted.expire(before=1)
        assert (tmp_path / "update-1").exists()
        restarted.expire()
        assert {path.name for path in tmp_path.iterdir()} == {
            "_committed",
            "update-0",
            "snapshot-1",
        }
        assert restarted.superseded() == [str(tmp_path / "update-0")]
        assert self.values(restarted.read()) == ["added", "c", "d", "new"]

    @pytest.mark.parametrize("one_in", [3, 97, 5_000])
    def test_pushdown_filter_covers_all_composite_keys(self, spark, one_in):
        df = spark.range(50_000).selectExpr(
            "id % 40 AS a", "string(id) AS b", f"id % {one_in} = 0 AS wanted"
        )
        assert df.filter(
            col("wanted") & ~build_pushdown_filter(df.filter("wanted"), "a", "b")
        ).isEmpty()

    def test_pushdown_filter_uses_range_for_many_keys(self, spark):
        assert (
            spark.range(90_000)
            .filter(build_pushdown_filter(spark.range(10, 50_000, 2), "id"))
            .count()
            == 49_989
        )
        assert (
            spark.range(9000)
            .filter(build_pushdown_filter(spark.range(10, 50, 2), "id"))
            .count()
            == 20
        )
