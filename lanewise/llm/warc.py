"""Writes pages to dictionary-compressed WARC archives, and reads such archives.

An archive follows the Zstandard convention for WARC files: a leading skippable frame holds the
dictionary, and every record is a separate frame. This allows random access to a record by offset,
while the dictionary supplies the headers and markup that small records have in common.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lanewise.llm.layout import deduplicate_by_key, store
from lanewise.sources import files

SUFFIX = ".warc.zst"

# Magic numbers of the dictionary frame and of a compressed frame, and the WARC revisit profile.
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_ZSTD_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_UNKNOWN_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_MAX_SAMPLE_BYTES = 64 << 10
_MIN_SAMPLES = 64
_READ_BYTES, _BATCH_BYTES = 64 << 10, 4 << 20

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
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    dictionary_bytes: int = 110 << 10,
    sample_records: int = 1000,
    archive_bytes: int = 256 << 20,
    level: int = 3,
) -> DataFrame:
    """Archive each page's `url` and `html`; return `page_id`, `archive`, `offset` and `length`.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest
    `page_id` is written as a response record and the others as revisit records that refer to it.
    The dictionary is trained on at most `sample_records` records of up to 64 KiB. The writer rolls
    over to a new archive once the current one reaches `archive_bytes`.

    Files are committed by renaming, and a retried task writes the same bytes under the same names.
    Each call adds uniquely named files and does not modify existing files in `folder`.

    A null `html` becomes an empty payload and a null `url` becomes `about:blank`; characters not
    allowed in a URI are percent-encoded. A duplicate `page_id` is archived once, with its greatest
    `html`. Rows with a null `page_id` are dropped, as nothing could refer to them. Other columns
    are ignored. Empty input produces no files.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), "url", "html").dropna(
        subset="page_id"
    )
    pages = deduplicate_by_key(pages, "page_id", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    digests = pages.select(
        "page_id",
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        F.length("payload").alias("size"),
    )
    digests = store(digests, "payload-digests")

    serializer = _RecordSerializer(captured_at or datetime.now(UTC))
    sample = _sample_pages(pages, digests, sample_records)
    dictionary = _train_dictionary(
        [serializer.record(**page) for page in sample], dictionary_bytes
    )
    output_dir = files.make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        frames = (
            (page["page_id"], compressor.compress(serializer.record(**page)))
            for page in _iter_rows(batches)
        )
        dictionary_frame = _build_dictionary_frame(dictionary)
        partition_id = TaskContext.get().partitionId()
        for file_number, first_frame in zip(count(), frames):
            name = (
                f"{serializer.id.hex[:12]}-{partition_id:06d}-{file_number:04d}{SUFFIX}"
            )
            header = dictionary_frame + compressor.compress(serializer.info(name))
            yield _write_file(
                f"{output_dir}/{name}",
                header,
                chain([first_frame], frames),
                archive_bytes,
            )

    revisits = store(_find_revisits(digests, revisit_from_bytes), "revisits")
    records = pages.join(revisits, "page_id", "left").sortWithinPartitions("page_id")
    return store(
        records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)),
        "archive-index",
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records of all archives in a folder, streaming each file.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload even for a
    revisit, whose `payload` is null and whose `refers_to` is the page that holds it. A digest
    mismatch raises an error. If `payloads` is false, payloads are verified but not returned.
    """
    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_rows(batches):
            buffer, buffered_bytes = [], 0
            for record in _read_file(file["file_path"]):
                buffer.append(record if payloads else {**record, "payload": None})
                buffered_bytes += 1024 + len(record["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return archive_files.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    eligible = digests.where(F.col("size") >= min_bytes)
    digest_groups = eligible.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")
    )
    duplicates = eligible.join(
        store(digest_groups.where("n > 1"), "repeated-payloads"), "digest"
    )
    return duplicates.where("page_id != refers_to").select("page_id", "refers_to")


def _sample_pages(pages: DataFrame, digests: DataFrame, sample_size: int) -> list[dict]:
    eligible_ids = digests.where(F.col("size") <= _MAX_SAMPLE_BYTES).select("page_id")
    sampled_ids = F.broadcast(
        eligible_ids.orderBy(F.xxhash64("page_id")).limit(sample_size)
    )
    sample = (
        pages.join(sampled_ids, "page_id", "left_semi")
        .toArrow()
        .sort_by("page_id")
        .to_pylist()
    )
    return sample or [{"page_id": 0, "url": None, "payload": b""}]


def _train_dictionary(records: list[bytes], dictionary_bytes: int) -> bytes:
    """Train a Zstandard dictionary, repeating the records if there are too few for the trainer."""
    samples = records * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(dictionary_bytes, samples, k=256, d=8).as_bytes()


def _build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class _RecordSerializer:
    """Serializes the records of one `write_archives` call. Record ids are derived from its `id`."""

    def __init__(self, captured_at: datetime):
        self.id = uuid.uuid4()
        self._date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def info(self, file_name: str) -> bytes:
        fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
        block = b"software: lanewise\r\nformat: WARC File Format 1.1\r\n"
        return self._render("warcinfo", file_name, fields, block)

    def record(
        self,
        page_id: int,
        url: str | None,
        payload: bytes,
        refers_to: int | None = None,
    ) -> bytes:
        fields = {
            "WARC-Target-URI": quote(url or _UNKNOWN_URL, _URL_SAFE_CHARS),
            "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
            "Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        http_header = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload)
        )
        if refers_to is None:
            return self._render("response", page_id, fields, http_header + payload)
        fields["WARC-Profile"] = _REVISIT_PROFILE_URI
        fields["WARC-Refers-To"] = self._record_id(refers_to)
        fields["Refers-To-Page-ID"] = refers_to
        return self._render("revisit", page_id, fields, http_header)

    def _record_id(self, record_key: int | str) -> str:
        return f"<{uuid.uuid5(self.id, str(record_key)).urn}>"

    def _render(
        self, record_type: str, record_key: int | str, fields: dict, block: bytes
    ) -> bytes:
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(record_key),
            "WARC-Date": self._date,
            **fields,
            "Content-Length": len(block),
        }
        lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _write_file(
    uri: str, header: bytes, frames: Iterator[tuple[int, bytes]], limit: int
) -> pa.RecordBatch:
    """Write frames until the file reaches `limit` bytes, and return their offsets and lengths."""
    file_system, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    index, offset = [], len(header)
    with file_system.open_output_stream(temp_path, None, buffer_size=1 << 20) as file:
        file.write(header)
        for page_id, frame in frames:
            index.append(
                dict(zip(_INDEX_SCHEMA.names, (page_id, uri, offset, len(frame))))
            )
            offset += file.write(frame)
            if offset >= limit:
                break
    file_system.move(temp_path, path)
    return pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)


def _read_file(uri: str) -> Iterator[dict]:
    file_system, path = FileSystem.from_uri(quote(uri, _URL_SAFE_CHARS))
    with file_system.open_input_file(path) as file:
        for frame in _iter_frames(file, uri):
            record = io.BytesIO(frame)
            header = _read_header_fields(record)
            block = record.read(int(header.get("content-length", 0)))
            if not frame.startswith(b"WARC/") or record.read() != b"\r\n\r\n":
                raise ValueError(f"{uri} has a frame that is not exactly one record")
            if header["warc-type"] in ("response", "revisit"):
                yield _parse_record(header, block, uri)


def _iter_frames(file: BinaryIO, uri: str) -> Iterator[bytes]:
    decompressor = _create_decompressor(file)
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        chunks = []
        while not frame_decoder.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise ValueError(f"{uri} is cut off")
            chunks.append(frame_decoder.decompress(buffer))
            buffer = frame_decoder.unused_data
        yield b"".join(chunks)


def _create_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor, using the file's leading dictionary frame if it has one."""
    if file.read(4) != _DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(*struct.unpack("<I", file.read(4)))
    if dictionary.startswith(_ZSTD_FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_record(header: dict[str, str], block: bytes, uri: str) -> dict:
    message = io.BytesIO(block)
    http_header = _read_header_fields(message)
    algorithm, _, digest = header.get("warc-payload-digest", "").partition(":")
    payload = None
    size = _get_int_field(http_header, "content-length")
    if header["warc-type"] == "response":
        payload, expected_digest = message.read(), digest
        digest = _compute_digest(payload)
        size = len(payload)
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(
                f"{uri}: {header['warc-record-id']} does not match its digest"
            )
    return {
        "record_type": header["warc-type"],
        "record_id": header["warc-record-id"],
        "page_id": _get_int_field(header, "page-id"),
        "url": header.get("warc-target-uri"),
        "refers_to": _get_int_field(header, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None
