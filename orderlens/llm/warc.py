"""Web archives (WARC): write pages with deduplicated payloads, and stream records to and from a chunk table.

Tasks stream the files through PyArrow, so archives can be on any file system that both PyArrow and Spark can access:
a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    sha1,
    sha2,
    struct,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens import files
from orderlens.llm import warc_records
from orderlens.llm.selection import split_by_candidate_keys
from orderlens.llm.texts import use_small_batches
from orderlens.operators.joins import lookup_join
from orderlens.runtime import materialize

Record = TypeVar("Record")

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 1 << 30

_BATCH_BYTES = 4 << 20
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"

# Maps chunk table columns to their source record headers.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_CHUNK_SCHEMA = (
    f"archive STRING, record_no BIGINT, {' STRING, '.join(_HEADER_COLUMNS)} STRING, http_head STRING,"
    " preamble BINARY, chunk_no BIGINT, is_last BOOLEAN, data BINARY, bytes_so_far BIGINT, digest_so_far STRING,"
    " error STRING"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new folder.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the largest id (nulls last, ties broken by largest URL) becomes the response
    record, and the others become revisit records that refer to it and have no payload. Rows are deduplicated on all
    three columns, a null URL becomes ``about:blank``, and other columns are ignored. Only pages with duplicate
    payloads are shuffled.

    Files are renamed into place once complete, and a retried task rewrites the same files, so none is lost or
    duplicated.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def iter_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, memoryview]]:
        for batch in batches:
            payloads = (memoryview(payload.as_buffer()) for payload in batch["payload"])
            yield from zip(
                batch.drop_columns("payload").to_pylist(), payloads, strict=True
            )

    folder = _require_new_folder(pages.sparkSession, folder)
    planned = _plan_revisits(pages, min_revisit_bytes)
    _write_files(
        planned,
        iter_records,
        lambda archive, record: _write_page(archive, *record, date),
        folder,
        archive_bytes,
    )


def write_chunks(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write the records of a chunk table, such as a filtered crawl, byte for byte to archives in a new folder.

    Chunks may be in any order, and duplicates are ignored. They are sorted by record and streamed, so memory usage is
    independent of record size; record order is not preserved. Records with an ``error`` row are skipped. In any other
    record, a missing or modified chunk fails the job, because the incremental digests no longer match.
    """
    record_key = ("archive", "record_no")

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[bytes]]:
        for _, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*record_key),
        ):
            if (first_chunk := next(group))["error"] is None:
                yield _iter_verified_parts(chain([first_chunk], group))

    rows = chunks.select(
        *record_key, "chunk_no", "is_last", "preamble", "data", "digest_so_far", "error"
    )
    sorted_rows = rows.repartition(*record_key).sortWithinPartitions(
        *record_key, asc_nulls_first("chunk_no")
    )
    _write_files(
        sorted_rows,
        iter_records,
        warc_records.write_parts,
        _require_new_folder(chunks.sparkSession, folder),
        archive_bytes,
    )


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES, strict: bool = True
) -> DataFrame:
    """Read the payloads of all ``.warc`` and ``.warc.gz`` files at a path, in chunks of at most ``chunk_bytes``.

    Each row has its record's ``record_id`` and main headers, a zero-based ``chunk_no`` and the chunk's ``data``.
    ``bytes_so_far`` and ``digest_so_far`` (Base32 SHA-1) are cumulative, so on the ``is_last`` row they describe the
    full payload. An empty payload produces one empty chunk. Memory usage is independent of record size. The first
    chunk's ``preamble`` contains all of the record's raw headers.

    A corrupt archive fails the job if ``strict`` is set. Otherwise, its output ends with a row that has only
    ``archive``, the ``record_no`` at which reading stopped, and ``error``.
    """
    if chunk_bytes < 1:
        raise ValueError(f"A chunk needs room for a byte, not {chunk_bytes}.")
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def iter_rows(archive_path: str) -> Iterator[tuple[tuple, int]]:
        fs, fs_path = _resolve_filesystem(archive_path)
        records_read = 0
        with io.BufferedReader(
            fs.open_input_stream(fs_path), _BATCH_BYTES // 64
        ) as stream:
            try:
                for chunk in warc_records.read_chunks(stream, chunk_bytes):
                    metadata = (
                        archive_path,
                        chunk.record_no,
                        *map(chunk.headers.get, _HEADER_COLUMNS.values()),
                    )
                    size = (
                        len(chunk.data)
                        + len(chunk.http_head or "")
                        + sum(map(len, chunk.headers.values()))
                    )
                    records_read += chunk.is_last
                    yield (*metadata, *chunk[2:], None), size + len(
                        chunk.preamble or b""
                    )
            except (ValueError, OSError) as error:
                if strict or not _is_corruption_error(error):
                    raise ValueError(
                        f"{archive_path} cannot be read: {error}"
                    ) from error
                yield (
                    archive_path,
                    records_read,
                    *[None] * (len(schema) - 3),
                    str(error),
                ), 0

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row, size in chain.from_iterable(
            iter_rows(name) for batch in batches for name in batch[0].to_pylist()
        ):
            rows.append(row)
            if (buffered_bytes := buffered_bytes + size) >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    # The binaryFile source is used only to list the files and distribute them across tasks by size.
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return (
        listing.select("path")
        .mapInArrow(read_partition, _CHUNK_SCHEMA)
        .withColumn("page_id", col("page_id").try_cast("bigint"))
    )


def page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in a chunk table, with revisits resolved.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload as read, ``record_type``, the
    page id that a revisit ``refers_to``, ``url``, and whether the digest matches the header (``digest_matches``).
    Size and digest are null for a revisit whose response is missing from the chunk table.
    """
    last_chunks = chunks.where(
        col("is_last") & col("record_type").isin("response", "revisit")
    )
    records = materialize(
        last_chunks.select(*_HEADER_COLUMNS, "bytes_so_far", "digest_so_far")
    )
    responses = records.where(col("record_type") == "response")
    originals = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.max(
            struct(col("page_id").alias("refers_to"), "bytes_so_far", "digest_so_far")
        ).alias("original")
    )
    revisits = records.where(col("record_type") == "revisit").drop(
        "bytes_so_far", "digest_so_far"
    )
    resolved = lookup_join(
        revisits,
        originals.select("refers_to_record", "original.*"),
        "refers_to_record",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
        (upper("stated_digest") == concat(lit("SHA1:"), "digest_so_far")).alias(
            "digest_matches"
        ),
    )


def _require_new_folder(spark: SparkSession, folder: str) -> str:
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    return files.qualify_path(spark, folder)


def _write_files(
    df: DataFrame,
    iter_records: Callable[[Iterator[pa.RecordBatch]], Iterator[Record]],
    write_record: Callable[[pa.NativeFile, Record], None],
    folder: str,
    archive_bytes: int,
) -> None:
    """Write each partition's records with ``write_record``, rolling over to a new archive at ``archive_bytes``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = _resolve_filesystem(folder)
        fs.create_dir(output_dir)
        records = iter_records(batches)
        for file_no, first_record in zip(count(), records):
            temp_path = f"{output_dir}/_unfinished-{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BATCH_BYTES
            ) as archive:
                for record in chain([first_record], records):
                    write_record(archive, record)
                    if archive.tell() >= archive_bytes:
                        break
            fs.move(
                temp_path,
                f"{output_dir}/pages-{TaskContext.get().partitionId():06d}-{file_no:04d}.warc.gz",
            )
        yield from ()

    use_small_batches(df.sparkSession)
    df.mapInArrow(write_partition, "nothing INT").write.format("noop").mode(
        "append"
    ).save()
    files.try_create_marker(df.sparkSession, f"{folder}/_SUCCESS")


def _iter_verified_parts(chunks: Iterator[dict]) -> Iterator[bytes]:
    """Yield a record's bytes from its sorted chunks, validating chunk numbers and digests."""
    digest = hashlib.sha1(usedforsecurity=False)
    for expected_no, (chunk_no, duplicates) in enumerate(
        groupby(chunks, itemgetter("chunk_no"))
    ):
        chunk = next(duplicates)
        record_label = f"Record {chunk['record_no']} of {chunk['archive']}"
        digest.update(data := chunk["data"] or b"")
        if (
            chunk_no != expected_no
            or warc_records.base32(digest.digest()) != chunk["digest_so_far"]
        ):
            raise ValueError(
                f"{record_label} is not whole: chunk {expected_no} is missing or altered."
            )
        yield from (data,) if chunk_no else (chunk["preamble"], data)
    if not chunk["is_last"]:
        raise ValueError(f"{record_label} is not whole: its last chunk is missing.")


def _plan_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each distinct ``page`` with its ``payload`` and, for revisits, the ``original`` page."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(
        col("page_id").cast("bigint").alias("id"), make_valid_utf8("url").alias("url")
    )
    # SHA-1 collisions can be crafted, so compare payloads by SHA-256 rather than by the recorded digest.
    rows = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    page_hashes = materialize(rows.drop("payload"))
    groups = page_hashes.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    duplicate_hashes = materialize(groups.where(col("copies") > 1).drop("copies"))

    candidates, unique_rows = split_by_candidate_keys(rows, duplicate_hashes, "content")
    classified = lookup_join(
        candidates, duplicate_hashes, "content", "left", keys_like=page_hashes
    )
    is_revisit = (col("original") != col("page")) & (
        length("payload") >= min_revisit_bytes
    )
    classified = classified.select(
        "page", "content", *_drop_revisit_payload(is_revisit)
    ).dropDuplicates(["page", "content"])
    return classified.sortWithinPartitions("page", "content").unionByName(
        unique_rows, allowMissingColumns=True
    )


def _drop_revisit_payload(is_revisit: Column) -> list[Column]:
    """Keep only the size and digest of a revisit's payload, to avoid shuffling duplicate payloads again."""
    original = struct(
        "original.*",
        length("payload").alias("size"),
        unhex(sha1("payload")).alias("sha1"),
    )
    return [
        when(is_revisit, original).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    ]


def _write_page(
    archive: pa.NativeFile, row: dict, payload: memoryview, date: str
) -> None:
    page, original = row["page"], row["original"]
    size = original["size"] if original else len(payload)
    digest = (
        original["sha1"]
        if original
        else hashlib.sha1(payload, usedforsecurity=False).digest()
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, row["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{warc_records.base32(digest)}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, row["content"], date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    warc_records.write_record(archive, headers, [http_head.encode(), payload])


def _record_id(page: dict, content_hash: str, date: str) -> str:
    """Derive a deterministic record id, so that a revisit can reference its response without a lookup."""
    name = f"{page['id']} {content_hash} {date} {page['url']!r}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    """Return the page URL, percent-encoding any character that could break a header line."""
    return quote(page["url"] or "about:blank", safe=_URL_PUNCTUATION)


def _is_corruption_error(error: Exception) -> bool:
    """Return whether an error indicates a corrupt archive rather than a possibly transient storage failure."""
    return isinstance(error, ValueError) or any(
        term in str(error).lower() for term in ("zlib", "compressed stream")
    )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), rest
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
