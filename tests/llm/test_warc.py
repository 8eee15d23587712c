"""WARC round-trip tests, with format checks by an independent parser. All pages and URLs are synthetic."""

from __future__ import annotations

import base64
import hashlib
import zlib
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from cuadre.llm import queries, warc
from tests.llm.support import sort_rows, collect_sorted, with_conflicting_columns
from tests.support import settings

LONG = "<p>ñ😀</p>\r\n\r\nWARC/1.1\r\n" * 20_000
PAGES = [
    (5, "http://a.example/5", LONG),
    (3, "http://a.example/3", LONG),
    (4, "http://a.example/ñ x\r\nWARC-Type: forged", "<p>four</p>"),
    (4, "http://a.example/other", "<p>shares an id</p>"),
    (None, None, "<p>four</p>"),
    (7, None, None),
    (8, "", ""),
    (8, "", ""),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        digest(payload),
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def write(spark, pages, folder, min_revisit_bytes=0, **options):
    pages = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    return warc.write_archives(
        warc.chunk_pages(pages, min_revisit_bytes, chunk_bytes=999),
        str(folder),
        **options,
    )


def read_page_records(archives_df):
    return collect_sorted(
        warc.build_page_records(warc.read_chunks(archives_df)).drop("url")
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    archives_df = write(spark, PAGES, tmp_path / "a folder%20", archive_bytes=1)
    expected = [
        expected_record(i, html, ref_id)
        for (i, _, html), ref_id in zip(PAGES, [3, None, None, None, 4, None, 7])
    ]
    assert collect_sorted(archives_df, "n_records") == [(1,)] * 7
    assert (
        read_page_records(archives_df)
        == read_page_records(warc.list_archives(spark, str(tmp_path)))
        == sort_rows(expected)
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    record_types = [
        row[3]
        for row in read_page_records(
            write(spark, PAGES, tmp_path, min_revisit_bytes=12)
        )
    ]
    assert record_types.count("revisit") == 1


def test_chunks_have_bounded_size_and_running_digest(spark, tmp_path):
    chunks_df = warc.read_chunks(
        write(spark, PAGES, tmp_path), chunk_bytes=50_000
    ).orderBy("record_id", "chunk_no")
    payloads = set()
    for _, record_chunks in groupby(chunks_df.collect(), lambda chunk: chunk.record_id):
        payload, record_chunks = b"", list(record_chunks)
        for chunk_no, chunk in enumerate(record_chunks):
            payload += chunk.data
            assert len(chunk.data) <= 50_000 and (chunk.chunk_no, chunk.is_last) == (
                chunk_no,
                chunk is record_chunks[-1],
            )
            assert (chunk.bytes_so_far, chunk.digest_so_far) == (
                len(payload),
                digest(payload),
            )
        payloads.add(payload.decode())
    assert payloads == {html or "" for _, _, html in PAGES}


def test_chunks_round_trip(spark, tmp_path):
    written_df = warc.chunk_pages(
        spark.createDataFrame(PAGES, "page_id long, url string, html string")
    )
    read_df = warc.read_chunks(warc.write_archives(written_df, str(tmp_path)))
    assert collect_sorted(written_df.drop("header", "original")) == collect_sorted(
        read_df.drop("path", "headers")
    )


@pytest.mark.parametrize(
    ("lost", "complaint"),
    [("chunk_no = 2", "at chunk 3"), ("is_last", "lacks its last chunk")],
)
def test_write_rejects_record_with_missing_chunk(spark, tmp_path, lost, complaint):
    chunks_df = warc.chunk_pages(
        spark.createDataFrame(PAGES[:1], "page_id long, url string, html string")
    )
    with pytest.raises(Exception, match=complaint):
        warc.write_archives(chunks_df.filter(f"NOT ({lost})"), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))


def test_large_payload_is_chunked_before_shuffle(spark, tmp_path):
    pages_df = spark.range(1).selectExpr(
        "id AS page_id", "'' AS url", "repeat(id || '<p>ab</p>', 20000000) AS html"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        chunks_df = warc.chunk_pages(pages_df)
        downstream_plan, _, upstream_plan = (
            chunks_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("MapInArrow")
        )
        assert (
            "payload#" not in downstream_plan
            and "Exchange" not in upstream_plan.partition("Range")[0]
        )
        archives_df = warc.write_archives(chunks_df, str(tmp_path))
    assert read_page_records(archives_df) == [
        expected_record(0, "0<p>ab</p>" * 20_000_000)
    ]


def test_each_record_is_one_well_formed_gzip_member(spark, tmp_path):
    write(spark, PAGES, tmp_path)
    headers = []
    for remaining in (path.read_bytes() for path in tmp_path.iterdir()):
        while remaining:
            decompressor = zlib.decompressobj(31)
            raw_header, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            version, *lines = raw_header.decode("ascii").split("\r\n")
            headers.append(dict(line.split(": ", 1) for line in lines))
            assert (
                version == "WARC/1.1"
                and block[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
            )
            remaining = decompressor.unused_data
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    assert (
        sorted(fields["WARC-Type"] for fields in headers_by_id.values())
        == ["response"] * 4 + ["revisit"] * 3
    )
    for fields in (fields for fields in headers if fields["WARC-Type"] == "revisit"):
        assert (
            headers_by_id[fields["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == fields["WARC-Payload-Digest"]
        )


# Template for synthetic third-party archives. The tests below cover one valid and three deliberately corrupt files.
THIRD_PARTY_RECORD_TEMPLATE = b"WARC/1.0\r\nwarc-type: response\r\nNote: two\r\n lines\r\n%bContent-Length: 3\r\n\r\nabc\r\n\r\n"


def test_reads_uncompressed_archive_with_folded_headers(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_RECORD_TEMPLATE % b"")
    chunks_df = warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    assert collect_sorted(chunks_df, "data", "headers.note") == [(b"abc", "two lines")]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ((THIRD_PARTY_RECORD_TEMPLATE % b"")[:-6], "ends within"),
        (
            THIRD_PARTY_RECORD_TEMPLATE
            % f"WARC-Payload-Digest: sha1:{digest(b'abd')}\r\n".encode(),
            "digest",
        ),
        (b"<html>\r\n\r\n", "no WARC record"),
    ],
)
def test_corrupt_archive_raises(spark, tmp_path, content, complaint):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match=complaint):
        warc.read_chunks(warc.list_archives(spark, str(tmp_path))).collect()


def test_empty_input(spark, tmp_path):
    assert read_page_records(write(spark, [], tmp_path)) == []


def test_query_matches_source_pages(spark, sample_dir):
    first_id_by_html, expected = {}, []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        expected.append(
            expected_record(
                page["page_id"], page["html"], first_id_by_html.get(page["html"] or "")
            )
        )
        first_id_by_html.setdefault(page["html"] or "", page["page_id"])
    assert collect_sorted(
        queries.archive_round_trip(spark, sample_dir).drop("url")
    ) == sort_rows(expected)
