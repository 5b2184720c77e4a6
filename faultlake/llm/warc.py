"""Read and write pages as dictionary-compressed WARC archives.

Tasks stream archives through Arrow file systems, so the directory may be on a shared local file
system, HDFS, S3 or GCS. An archive is renamed to its final path only once it is complete. Writes
are idempotent: a retried task writes the same bytes to the same path.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultlake.errors import SettingsError
from faultlake.llm.arrays import iter_chunk_slices
from faultlake.llm.corpus import salted_shuffle_join, stored, text_or_empty
from faultlake.llm.warc_format import (
    create_compressor,
    build_dictionary_frame,
    format_record,
    format_http_headers,
    parse_archive,
    extract_payload,
)
from faultlake.storage.folders import Folder

_SUFFIX = ".warc.zst"
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 * 1024**2
_ROW_OVERHEAD_BYTES = 512
# Truncate training payloads to this size so a few long records cannot dominate the dictionary.
_SAMPLE_BYTES = 16 * 1024
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class WarcWriteOptions:
    """Options for writing WARC archives.

    Payloads of at least ``revisit_bytes`` are deduplicated. The compression dictionary is trained
    on at most ``training_records`` records, sampled by hash from the full input; it affects only
    archive size. The writer rolls over to a new archive once it reaches ``archive_bytes``.
    """

    revisit_bytes: int = 1000
    dictionary_bytes: int = 64 * 1024
    training_records: int = 1000
    level: int = 3
    archive_bytes: int = 1024**3


def write_warc(
    pages: DataFrame,
    folder: str,
    options: WarcWriteOptions = WarcWriteOptions(),
    timestamp: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to the new ``folder``.

    Among identical payloads that meet the size threshold, the page with the largest id becomes the
    response record and the rest become revisit records; null ids rank lowest. Duplicate rows
    produce identical records. Null html becomes an empty payload, a null URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns
    are not read, and empty input produces no archives.

    Returns the index, which is committed last to the ``index`` subdirectory. It maps each
    ``page_id`` to its ``archive`` and the ``offset`` and ``length`` of its frame.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).has_data():
        raise SettingsError(f"{folder} is not empty")
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    date = f"{(timestamp or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    dictionary = _train_dictionary(payloads, date, options)
    records = _with_revisit_targets(payloads, options.revisit_bytes)
    write_partition = partial(
        _write_archives, Folder(spark, folder).uri, dictionary, date, options
    )
    index = records.sortWithinPartitions("page_id", "url", "digest").mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the archives in ``folder``. Each archive is streamed by one task.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record`` and
    ``payload``, which is empty for revisit records. A corrupt archive fails the read.
    """
    archives = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=f"*{_SUFFIX}"
    )
    paths = archives.select(F.col("_metadata.file_path").alias("uri"))
    return paths.mapInArrow(_read_archives, from_arrow_schema(_RECORD_SCHEMA))


def summarize_payloads(records: DataFrame) -> DataFrame:
    """Return each record's payload size and SHA-1, resolving revisits to their response record."""
    summaries = stored(
        records.select(
            F.coalesce("refers_to_record", "record_id").alias("holder"),
            "page_id",
            "record_type",
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    responses = summaries.where("record_type != 'revisit'")
    revisit_targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = summaries.where("record_type = 'revisit'").select(
        "holder", "page_id", "record_type"
    )
    resolved = salted_shuffle_join(revisits, revisit_targets, ["holder"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _with_revisit_targets(payloads: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add each page's payload ``digest`` and the ``original`` page it revisits, if any."""
    with_digest = payloads.withColumn("digest", F.sha2("payload", 256))
    page_key = F.struct("page_id", "url")
    candidates = with_digest.where(F.octet_length("payload") >= revisit_bytes)
    groups = candidates.groupBy("digest").agg(
        F.max(page_key).alias("original"), F.count("*").alias("size")
    )
    joined = salted_shuffle_join(
        with_digest, groups.where("size > 1").drop("size"), ["digest"], "left"
    )
    return joined.withColumn("original", F.nullif("original", page_key))


def _train_dictionary(
    payloads: DataFrame, date: str, options: WarcWriteOptions
) -> bytes:
    """Train a Zstandard dictionary, returning empty bytes if there are too few samples."""
    # Keep the head and tail of long payloads, where the boilerplate shared across pages appears.
    half_size = _SAMPLE_BYTES // 2
    payload = F.col("payload")
    head_and_tail = F.concat(
        F.substring(payload, 1, half_size), F.substring(payload, -half_size, half_size)
    )
    truncated = payloads.withColumn(
        "payload",
        F.when(F.octet_length(payload) > _SAMPLE_BYTES, head_and_tail).otherwise(
            payload
        ),
    )
    sample_hash = F.xxhash64("page_id", "url")
    stride = max(payloads.count() // options.training_records, 1)
    sampled = truncated.where(F.pmod(sample_hash, F.lit(stride)) == 0).orderBy(
        sample_hash, "payload"
    )
    pages = sampled.limit(options.training_records).collect()
    try:
        samples = [_build_record(page.asDict(), date) for page in pages]
        return zstandard.train_dictionary(
            options.dictionary_bytes, samples, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page.get("original")
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, date, digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return format_record(
        headers, format_http_headers(len(payload)) + (b"" if original else payload)
    )


def _record_id(page: dict, date: str, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str) -> str:
    return _UNSAFE_URI_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _write_archives(
    folder: str,
    dictionary: bytes,
    date: str,
    options: WarcWriteOptions,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    compressor = create_compressor(dictionary, options.level)
    pages = (
        page
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["payload"])
        for page in batch[chunk_slice].to_pylist()
    )

    def write_and_index_pages() -> Iterator[tuple]:
        page, file_number = next(pages, None), 0
        while page:
            file_name = (
                f"part-{TaskContext.get().partitionId():05}-{file_number:05}{_SUFFIX}"
            )
            temp_path = f"{path}/_{uuid.uuid4().hex}.open"
            with file_system.open_output_stream(
                temp_path, buffer_size=_BATCH_BYTES
            ) as archive:
                offset = archive.write(build_dictionary_frame(dictionary))
                while page:
                    length = archive.write(
                        compressor.compress(_build_record(page, date))
                    )
                    yield page["page_id"], file_name, offset, length
                    page, offset = next(pages, None), offset + length
                    if offset >= options.archive_bytes:
                        break
            file_system.move(temp_path, f"{path}/{file_name}")
            file_number += 1

    return _to_record_batches(write_and_index_pages(), _INDEX_SCHEMA)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["uri"].to_pylist():
            yield from _to_record_batches(_iter_archive_records(uri), _RECORD_SCHEMA)


def _iter_archive_records(uri: str) -> Iterator[tuple]:
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as archive:
        for headers, block in parse_archive(archive):
            page_id = headers.get("warc-page-id")
            yield (
                headers["warc-record-id"],
                headers["warc-type"],
                page_id and int(page_id),
                headers.get("warc-target-uri"),
                headers.get("warc-refers-to"),
                extract_payload(headers, block),
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="%/:@"))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of a few megabytes each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
