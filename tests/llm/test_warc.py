import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from orderlens.llm import queries, warc, warc_records
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, generate_text
from tests.support import data_folder

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Handwritten to mimic third-party output: an older WARC version, different header casing and a folded header line.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Payload-Digest: sha1:WRONG\r\n"
    b"Content-Type:\r\n application/http\r\nContent-Length: 26\r\n\r\nHTTP/1.1 404 No\r\n\r\nmissing\r\n\r\n"
)


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_records(pages, min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(page, (page[2] or "").encode()) for page in set(pages)]
    records = []
    for page, payload in payloads:
        duplicates = [
            other_page
            for other_page, other_payload in payloads
            if other_payload == payload and len(payload) >= min_revisit_bytes
        ]
        original = max(
            duplicates,
            key=lambda row: (row[0] is not None, row[0], row[1] or ""),
            default=page,
        )
        type_and_refers_to = (
            ("response", None) if original == page else ("revisit", original[0])
        )
        records.append((page[0], len(payload), sha1(payload), *type_and_refers_to))
    return records


def make_edge_case_pages() -> list[tuple]:
    pages = [
        (page_id, f"http://example.invalid/{page_id}", text)
        for page_id, text in make_edge_case_rows()
    ]
    pages += [
        (60, None, THIRD_PARTY_WARC.decode()),
        (61, "http://é.invalid/a b\r\nWARC-Type: revisit", "\r\n\r\n"),
    ]
    pages += [(None, "", "one")]
    return pages + [
        (100 + n, f"http://example.invalid/{n}", generate_text(n * (n % 3 == 0), 900))
        for n in range(240)
    ]


@pytest.mark.parametrize(("large", "min_revisit_bytes"), [(False, 4), (True, 0)])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, request, tmp_path, large, min_revisit_bytes
):
    if large:
        request.getfixturevalue("as_if_large")
    output_dir = str(tmp_path / "web archive")
    warc.write_archives(
        documents(spark, make_edge_case_pages(), PAGE_SCHEMA),
        output_dir,
        min_revisit_bytes,
        archive_bytes=20_000,
    )
    chunks_df = warc.read_chunks(spark, output_dir, chunk_bytes=5000)
    records = warc.page_records(chunks_df).collect()
    assert sort_rows(row[:5] for row in records) == sort_rows(
        reference_records(make_edge_case_pages(), min_revisit_bytes)
    )
    assert all(row.digest_matches for row in records)

    payloads = {}
    for chunk in chunks_df.orderBy("chunk_no").collect():
        payload_prefix = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 5000
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload_prefix),
            sha1(payload_prefix),
        )
    assert set(payloads.values()) == {
        (html or "").encode() for _, _, html in make_edge_case_pages()
    }


def test_each_record_is_a_gzip_member_with_required_headers(spark, tmp_path):
    pages_df = documents(
        spark,
        [(n, f"http://example.invalid/{n}", "<p>same</p>") for n in (1, 2)],
        PAGE_SCHEMA,
    )
    warc.write_archives(
        pages_df, str(tmp_path / "out"), captured_at=datetime(2030, 1, 2, tzinfo=UTC)
    )
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining).decode())
        remaining = decompressor.unused_data
    response, revisit = sorted(members)
    assert response.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert response.endswith("\r\n\r\n<p>same</p>\r\n\r\n") and "<p>" not in revisit
    assert (
        "WARC-Date: 2030-01-02T00:00:00Z" in response
        and "identical-payload-digest" in revisit
    )
    assert response.splitlines()[2].replace("Record-ID", "Refers-To") in revisit
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path / "out"))


def test_peak_memory_is_bounded_for_large_records():
    archive, megabyte = io.BytesIO(), bytes(1 << 20)
    tracemalloc.start()
    warc_records.write_record(archive, {"WARC-Type": "resource"}, [megabyte] * 64)
    archive.seek(0)
    cumulative_sizes = [
        chunk.bytes_so_far
        for chunk in warc_records.read_chunks(gzip.open(archive), warc.CHUNK_BYTES)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cumulative_sizes[-1] == 64 << 20 and peak_bytes < 4 << 20


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    chunks_df = warc.read_chunks(spark, str(tmp_path))
    assert sort_rows(
        chunks_df.select("record_no", "record_type", "http_head", "data").collect()
    ) == [
        (0, "warcinfo", None, b"hello"),
        (1, "response", "HTTP/1.1 404 No", b"missing"),
    ]
    assert [row.digest_matches for row in warc.page_records(chunks_df).collect()] == [
        False
    ]


def test_corrupt_archives_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    # These archives are intentionally corrupt.
    corrupt_archives = {
        "cut.warc": THIRD_PARTY_WARC[:-8],
        "cut.warc.gz": gzip.compress(THIRD_PARTY_WARC)[:-20],
        "garbled.warc.gz": b"no gzip at all",
        "length.warc": THIRD_PARTY_WARC.replace(b"length: 5", b"length: 3"),
        "other.warc": b"GET / HTTP/1.1\r\n",
    }
    for name, content in {
        **corrupt_archives,
        "whole.warc.gz": gzip.compress(THIRD_PARTY_WARC),
    }.items():
        (tmp_path / name).write_bytes(content)
    with pytest.raises(PythonException, match="cannot be read"):
        warc.read_chunks(spark, str(tmp_path)).collect()
    rows = warc.read_chunks(spark, str(tmp_path), strict=False).collect()
    assert sorted(
        row.archive.rpartition("/")[2] for row in rows if row.error
    ) == sorted(corrupt_archives)
    assert sum(row.archive.endswith("whole.warc.gz") for row in rows) == 2


def test_out_of_order_chunks_round_trip_byte_for_byte(spark, tmp_path):
    # The third record is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(
        THIRD_PARTY_WARC + THIRD_PARTY_WARC[THIRD_PARTY_WARC.rindex(b"WARC/1.0") : -6]
    )
    chunks_df = warc.read_chunks(
        spark, str(tmp_path / "cut.warc"), chunk_bytes=2, strict=False
    )
    warc.write_chunks(
        chunks_df.union(chunks_df).orderBy("digest_so_far"),
        str(tmp_path / "out"),
        archive_bytes=1,
    )
    records = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    ]
    assert len(records) == 2 and b"".join(sorted(records, key=len)) == THIRD_PARTY_WARC


@pytest.mark.usefixtures("as_if_large")
def test_filtered_crawl_preserves_response_records(spark, tmp_path):
    crawl_dir = str(tmp_path / "crawl")
    filtered_dir = str(tmp_path / "filtered")
    warc.write_archives(
        documents(spark, make_edge_case_pages(), PAGE_SCHEMA), crawl_dir
    )
    warc.write_chunks(
        warc.read_chunks(spark, crawl_dir, chunk_bytes=5000).where(
            "record_type = 'response'"
        ),
        filtered_dir,
    )
    records = warc.page_records(warc.read_chunks(spark, filtered_dir)).collect()
    assert sort_rows(row[:5] for row in records) == sort_rows(
        row for row in reference_records(make_edge_case_pages()) if row[3] == "response"
    )


@pytest.mark.parametrize(
    ("kept", "data"),
    [("chunk_no != 1", "data"), ("NOT is_last", "data"), ("true", "X'0000'")],
)
def test_rejects_record_with_missing_or_modified_chunk(spark, tmp_path, kept, data):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    chunks_df = warc.read_chunks(spark, str(tmp_path / "plain.warc"), chunk_bytes=2)
    with pytest.raises(PythonException, match="is not whole"):
        warc.write_chunks(
            chunks_df.where(kept).withColumn("data", expr(data)), str(tmp_path / "out")
        )
    assert not list((tmp_path / "out").glob("*.warc.gz"))


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(documents(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert (
        warc.page_records(warc.read_chunks(spark, str(tmp_path / "out"))).collect()
        == []
    )
    warc.write_chunks(
        warc.read_chunks(spark, str(tmp_path / "out")), str(tmp_path / "copy")
    )
    assert warc.read_chunks(spark, str(tmp_path / "copy")).collect() == []


def test_report_matches_reference_records(spark):
    data_dir = data_folder("sf0.01")
    pages = map(tuple, queries.read_table(spark, data_dir, "pages").collect())
    assert sort_rows(
        row[:5] for row in queries.archived_pages(spark, data_dir).collect()
    ) == sort_rows(reference_records(pages))
