"""Write web pages to WARC archives, and read archives sequentially with digest verification.

Each record is a separate gzip member. Archives are written and listed through Spark's built-in file sources, so
they work on any storage that Spark supports, and failed tasks leave no partial files.
"""

import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.llm.corpus import sanitize_text
from reelmill.llm.kernels.records import digest, encode_gzip_member, read_records
from reelmill.llm.kernels.text import CHUNK_BYTES, chunks
from reelmill.llm.sieve import bloom_filter_join
from reelmill.workspace import materialize, broadcast_if_small

# Spark loads archives up to this size fully into memory. Larger ones are streamed through Arrow's file systems.
WHOLE_ARCHIVE_BYTES = 128 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_EMPTY_MEMBER = zlib.compress(b"", wbits=zlib.MAX_WBITS | 16)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_megabytes: int = 32,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``*.warc.gz`` files in a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id becomes a response record and the rest become revisit records. Rows
    that repeat the smallest id or have a null id are also responses. A missing URL is written as ``about:blank``, and
    other columns are ignored. Each archive holds about ``archive_megabytes`` of uncompressed page data.

    ``Page-ID``, ``Refers-To-Page-ID`` and ``Payload-Length`` are non-standard extension headers.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def make_record_id(*key_parts: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((folder, *key_parts))).urn}>"

    def encode_record(
        row_key: tuple,
        page_id: int | None,
        url: str | None,
        text: bytes,
        refers_to: int | None,
    ) -> bytes:
        payload_digest = digest(text)
        is_revisit = refers_to is not None
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": make_record_id(
                row_key if page_id is None else page_id, payload_digest
            ),
            "WARC-Date": warc_date,
            "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
            "WARC-Payload-Digest": payload_digest,
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": (
                make_record_id(refers_to, payload_digest) if is_revisit else None
            ),
            "Page-ID": page_id,
            "Refers-To-Page-ID": refers_to,
            "Payload-Length": len(text),
            "Content-Type": "application/http; msgtype=response",
        }
        return encode_gzip_member(
            headers,
            _HTTP_HEAD % len(text) + (b"" if is_revisit else text),
            compression_level,
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_id, chunk in enumerate(chunks(batches)):
            members = b"".join(
                encode_record((partition_id, chunk_id, i), **page)
                for i, page in enumerate(chunk.to_pylist())
            )
            # Strip the trailing zero byte, which the text writer restores as the line separator. Gzip members under
            # 16 MiB always end in zero; if a larger one does not, append an empty member first.
            yield pa.record_batch(
                {
                    "run": [
                        (
                            members
                            if members.endswith(b"\0")
                            else members + _EMPTY_MEMBER
                        )[:-1]
                    ]
                }
            )

    encoded = _with_originals(pages, min_revisit_bytes).mapInArrow(
        encode_batches, "run BINARY"
    )
    writer = encoded.select(F.col("run").cast("string")).write.mode("errorifexists")
    writer.option("maxRecordsPerFile", max(1, (archive_megabytes << 20) // CHUNK_BYTES))
    writer.text(folder, compression="none", lineSep="\0")
    _rename_archives(pages.sparkSession, folder)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``, the id of the original page for each duplicate payload.

    Only ids and hashes are joined on the payload hash, in a join that can split skewed keys. Full pages join by id.
    """
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("text"),
    ).withColumn("content", F.unhex(F.sha2("text", 256)))
    hashes = materialize(
        hashed_pages.where(F.length("text") >= min_bytes).select("page_id", "content"),
        "payloads",
    )
    originals = hashes.groupBy("content").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("pages")
    )
    originals = materialize(originals.where("pages > 1").drop("pages"), "responses")
    duplicates = (
        hashes.join(broadcast_if_small(originals), "content")
        .where("page_id > refers_to")
        .repartition("page_id")
        .distinct()
    )
    return bloom_filter_join(
        hashed_pages,
        materialize(duplicates, "revisits"),
        ["page_id", "content"],
        "left",
    ).drop("content")


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename the ``.txt`` output files to ``.warc.gz`` so that other tools recognize them as archives."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for file_path in (
        status.getPath() for status in fs.listStatus(hadoop_path(folder))
    ):
        stem, extension, _ = file_path.getName().rpartition(".txt")
        if extension and not fs.rename(
            file_path, hadoop_path(folder, f"{stem}.warc.gz")
        ):
            raise OSError(f"could not rename {file_path}")


def read_archives(
    spark: SparkSession, location: str, whole_archive_bytes: int = WHOLE_ARCHIVE_BYTES
) -> DataFrame:
    """Read archives from a file, folder or glob, one row per record. Each archive is read sequentially by one task.

    The columns are ``archive``, ``offset`` (of the gzip member), ``record_type``, ``record_id``, ``url``,
    ``payload_digest`` (without the algorithm prefix), ``headers`` (keyed by lower-case name), ``payload`` (without
    HTTP headers) and ``fault``. ``fault`` is null if the compression, content length and digests are valid, and
    otherwise describes the error. Records after a corrupt one are still read. An empty file yields no records.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path, content in (
            (path.as_py(), content)
            for batch in batches
            for path, content in zip(*batch.columns)
        ):
            if content.is_valid:
                stream = io.BytesIO(content.as_py())
            else:
                fs, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
                stream = fs.open_input_file(fs_path)
            with stream:
                for record in read_records(stream):
                    buffer.append({"archive": path, **record._asdict()})
                    buffered_bytes += (
                        len(record.payload or b"")
                        + sum(map(len, record.headers.values()))
                        + len(path)
                    )
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    archives = spark.read.format("binaryFile").load(location)
    small = archives.where(F.col("length") <= whole_archive_bytes).select(
        "path", "content"
    )
    large = archives.where(F.col("length") > whole_archive_bytes).select("path")
    records = small.unionByName(large, allowMissingColumns=True).mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    headers = F.col("headers")
    return records.select(
        "archive",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-target-uri"].alias("url"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "headers",
        "payload",
        "fault",
    )
