"""The pages are synthetic, and one archive is intentionally corrupted."""

import base64
import hashlib
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lanewise.llm.warc import read_archives, write_archives
from tests.comparison import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, table

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    menu = "<nav>The same menu on every page</nav>"
    htmls = [f"<html>{menu}<p>{i % 150}</p></html>" for i in range(200)]
    htmls += [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n"]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://a.test/{n}", html) for n, html in enumerate(htmls)],
    )
    archive_dir = tmp_path_factory.mktemp("warc") / "a crawl é"
    index = write_archives(pages, str(archive_dir), archive_bytes=12_000)
    return (
        [(html or "").encode() for html in htmls],
        str(archive_dir),
        index_by_key(index, "page_id"),
    )


def test_payloads_round_trip_and_duplicates_reference_last_occurrence(spark, archived):
    payloads, archive_dir, _ = archived
    records = index_by_key(read_archives(spark, archive_dir), "page_id")
    last_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    assert len(records) == len(payloads)
    for page_id, payload in enumerate(payloads):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        canonical_id = last_id_by_payload[payload]
        expected = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        record = records[page_id]
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert (record.payload_bytes, record.payload_digest) == (len(payload), digest)


def test_record_is_readable_at_offset_with_embedded_dictionary(archived):
    payloads, _, index = archived
    assert len({entry.archive for entry in index.values()}) > 2
    entry = index[100]
    data = Path(unquote(urlparse(entry.archive).path)).read_bytes()
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    dictionary = zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    record = decompressor.decompress(
        data[entry.offset :][: entry.length], allow_extra_data=False
    )
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        payloads[100] + b"\r\n\r\n"
    )
    assert entry.length < len(zstandard.compress(record)) / 2


def test_edge_case_rows_small_payloads_and_truncated_archive(spark, tmp_path):
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (2, "http://é/\r\nX: y", "a"),
        (None, "u", "b"),
    ]
    pages = table(spark, PAGES_SCHEMA, rows).withColumn("refers_to", F.lit(5))
    assert write_archives(pages.limit(0), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []

    write_archives(pages, str(tmp_path), revisit_from_bytes=2)
    records = read_archives(spark, str(tmp_path)).select(
        "page_id", "url", "record_type"
    )
    assert sorted(records.collect()) == [
        (1, "about:blank", "response"),
        (2, "http://%C3%A9/%0D%0AX:%20y", "response"),
    ]
    archive = next(tmp_path.glob("*.zst"))
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()
