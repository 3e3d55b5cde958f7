import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rakewell.llm.capture_index import index_captures, merge_runs, url_key
from rakewell.llm.queries import capture_histories
from rakewell.llm.warc import read_archives, write_archives
from rakewell.llm.warc_records import (
    Capture,
    decode_record,
    encode_record,
    iter_gzip_members,
)
from tests.llm.corpora import generate_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@given(st.lists(st.lists(st.integers(0, 9), max_size=8).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls(spark):
    # The credentials are dummy values.
    expected = {
        "HTTPS://user:pw@WWW.Example.org:443/A/b?y=2&x=1#top": "org,example)/a/b?x=1&y=2",
        "http://blog.example.org.:8080": "org,example,blog:8080)/",
        "example.org?q": "org,example)/?q",
        None: ")/",
    }
    urls = table(spark, [(url,) for url in expected], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected


def test_round_trip_handles_edge_cases(spark, tmp_path):
    # A synthetic payload and URL that mimic WARC record boundaries and headers.
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_page = generate_text(random.Random(0), 300_000)
    # The last two values are the expected record type and the page that it refers to.
    rows = [
        (9, "http://a.example/", warc_like_payload, "revisit", 2),
        (
            2,
            "http://a.example/ü \r\nWARC-Type: revisit",
            warc_like_payload,
            "response",
            None,
        ),
        (None, "http://b.example/", warc_like_payload, "revisit", 2),
        (3, None, None, "response", None),
        (4, "", "", "revisit", 3),
        *[(5, "http://c.example/", long_page, "response", None)] * 2,
        (5, "http://d.example/", long_page, "revisit", 5),
    ]
    pages = with_conflicting_columns(
        table(spark, [row[:3] for row in rows], PAGES_SCHEMA), "payload", "capture"
    )
    output_dir = tmp_path / "a collection"
    manifest = write_archives(pages, str(output_dir), max_archive_bytes=1_000)
    (output_dir / "left-by-a-lost-executor.warc.gz").write_bytes(b"cut")
    records = read_archives(manifest).collect()

    actual = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    ]
    assert Counter(actual) == Counter(
        (page_id, len((html or "").encode()), digest(html), *rest)
        for page_id, _, html, *rest in rows
    )
    assert {record.payload for record in records} == {
        None,
        b"",
        warc_like_payload.encode(),
        long_page.encode(),
    }
    assert (
        sum(row.n_records for row in manifest.collect()) == len(rows)
        and manifest.count() > 2
    )
    for record in records:
        compressed = (output_dir / record.archive.rpartition("/")[2]).read_bytes()[
            record.offset :
        ][: record.length]
        assert gzip.decompress(compressed).startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(output_dir))


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    records = read_archives(
        write_archives(pages, str(tmp_path / "out"), min_revisit_bytes=3)
    )
    assert [
        record.page_id for record in records.filter("record_type = 'revisit'").collect()
    ] == [4]


def test_capture_index_is_globally_sorted_across_shards(spark, cluster_plans, tmp_path):
    rng = random.Random(0)
    hosts = ["hot"] * 300 + [f"host{rng.randrange(60)}" for _ in range(400)]
    timestamps = [
        datetime(2024, 12, 31, tzinfo=UTC) + timedelta(hours=rng.randrange(99))
        for _ in hosts
    ]
    rows = [
        (n, f"http://{host}.example/", f"version {n % 7}", timestamps[n])
        for n, host in enumerate(hosts)
    ]
    pages = table(spark, rows, f"{PAGES_SCHEMA}, fetched timestamp")
    manifest = write_archives(
        pages, str(tmp_path / "out"), "fetched", max_archive_bytes=30_000
    )
    index = index_captures(read_archives(manifest)).select(
        "position", "url_key", "timestamp", "page_id", "capture_no"
    )

    sorted_entries = sorted(
        (f"example,{host})/", f"{timestamps[n]:%Y%m%d%H%M%S}", n)
        for n, host in enumerate(hosts)
    )
    keys = [entry[0] for entry in sorted_entries]
    expected = [
        (position, *entry, position - keys.index(entry[0]))
        for position, entry in enumerate(sorted_entries)
    ]
    assert sorted(map(tuple, index.collect())) == expected


def test_corrupt_records_raise_value_error():
    # Simulate corruption by truncating or modifying a valid record.
    compressed = encode_record(
        Capture(1, "http://a.example/", "2024-01-01T00:00:00Z"), b"payload", None
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_gzip_members(io.BytesIO(compressed + compressed[:-3])))
    with pytest.raises(ValueError, match="digest"):
        decode_record(
            gzip.decompress(compressed).replace(b"payload\r\n", b"altered\r\n")
        )
    with pytest.raises(ValueError, match="whole"):
        decode_record(gzip.decompress(compressed)[:-1])


def test_empty_table(spark, tmp_path):
    assert (
        index_captures(
            read_archives(
                write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
            )
        ).collect()
        == []
    )


def test_query_returns_every_page(spark, small):
    pages = pq.read_table(small.path("pages")).to_pylist()
    result = capture_histories(spark, small.folder).collect()
    expected = [
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        for page in pages
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert sorted(row.position for row in result) == list(range(len(pages)))
