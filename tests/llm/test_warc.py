"""Round-trip tests for WARC archives, read with and without the index. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from keyweave.llm.members import MemberReader, write_members
from keyweave.llm.warc import WebArchive, resolve_revisits
from tests.compare import assert_rows_equal
from tests.llm.corpus import create_df, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    *[
        (page_id, f"http://s{page_id % 7}.example.org/{page_id}", f"<p>{page_id} é</p>")
        for page_id in range(100)
    ],
    *[
        (page_id, "http://hot.net/", f"version {page_id % 2}")
        for page_id in range(100, 150)
    ],
    (200, "http://example.org/", "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (201, "http://example.organic/", "😀" * 500_000),
    (202, None, None),
    (203, "no scheme: at all", ""),
    (204, "http://a.com/x\r\nWARC-Type: forged", "\r\n"),
    (None, "http://a.com/", "version 0"),
    *[(205, "https://WWW.b.com/?utm_source=x", "twice")] * 2,
]


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web") / "an archive"
    pages_df = with_conflicting_columns(create_df(spark, PAGES, SCHEMA))
    WebArchive(spark, str(path)).write(
        pages_df,
        datetime(2024, 5, 1, tzinfo=timezone.utc),
        file_bytes=4000,
        block_lines=4,
    )
    return path


def test_all_pages_round_trip_through_index(spark, folder, every_key_hot):
    expected = []
    for page_id, url, html in PAGES:
        original_id = max(
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        payload = (html or "").encode()
        expected.append(
            (
                page_id,
                (url or "").replace("\r\n", "%0D%0A"),
                payload,
                sha1_base32(payload),
                *type_and_reference,
            )
        )
    records_df = resolve_revisits(
        WebArchive(spark, str(folder)).fetch(create_df(spark, PAGES, SCHEMA)),
        ["payload"],
    )
    assert_rows_equal(
        records_df.select(
            "page_id", "url", "payload", "declared_digest", "record_type", "refers_to"
        ),
        expected,
    )


def test_files_can_be_read_sequentially_with_plain_gzip(folder):
    records = []
    for file in folder.glob("warc/*.warc.gz"):
        with gzip.open(file) as stream:
            while version := stream.readline():
                headers = dict(
                    line.decode()[:-2].split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(headers["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                records.append((headers, block.split(b"\r\n\r\n", 1)[1]))
    assert len(records) == len(PAGES)

    payloads = {
        headers["WARC-Record-ID"]: payload
        for headers, payload in records
        if headers["WARC-Type"] == "response"
    }
    for headers, payload in records:
        assert headers["WARC-Date"] == "2024-05-01T00:00:00Z"
        if headers["WARC-Type"] == "revisit":
            assert not payload
            payload = payloads[headers["WARC-Refers-To"]]
        assert headers["WARC-Payload-Digest"] == f"sha1:{sha1_base32(payload)}"


def test_single_url_reads_one_index_block_and_hot_url_spans_files(spark, folder):
    keys_df = create_df(
        spark, zip(["org,example,s3)/45", "net,hot)/", "zzz)/"]), "low string"
    )
    blocks_df = WebArchive(spark, str(folder)).index.blocks_for(
        keys_df.withColumn("high", F.concat("low", F.lit("\0")))
    )
    counts = {
        row[0]: row[1:]
        for row in blocks_df.groupBy("low")
        .agg(F.count("*"), F.count_distinct("file"))
        .collect()
    }
    assert counts["org,example,s3)/45"] == (1, 1)
    assert counts["net,hot)/"][0] >= 13 and counts["net,hot)/"][1] > 1
    assert "zzz)/" not in counts


def test_fetch_canonicalizes_urls_and_skips_unknown_urls(spark, folder):
    urls = [
        "https://www.S3.example.org/45/#x",
        "http://s3.example.org/4",
        "http://b.com",
    ]
    urls_df = create_df(spark, zip(urls), "url string")
    assert_rows_equal(
        WebArchive(spark, str(folder)).fetch(urls_df).select("page_id"),
        [(45,), (205,), (205,)],
    )


def test_fetch_domain_returns_only_domain_and_subdomains(spark, folder):
    assert_rows_equal(
        WebArchive(spark, str(folder)).fetch_domain("example.org").select("page_id"),
        zip([*range(100), 200]),
    )


def test_write_fails_if_archive_exists(spark, folder):
    with pytest.raises(FileExistsError):
        WebArchive(spark, str(folder)).write(create_df(spark, [], SCHEMA))


def test_task_retry_is_idempotent_and_corruption_is_detected(tmp_path):
    first, second = (
        list(write_members(tmp_path.as_uri(), ".gz", [b"one", b"two" * 50]))
        for _ in range(2)
    )
    [file] = tmp_path.iterdir()
    assert first == second
    file.write_bytes(file.read_bytes()[:-8] + bytes(8))
    with MemberReader(tmp_path.as_uri()) as reader:
        assert reader.read(*first[0]) == b"one"
        with pytest.raises(zlib.error):
            reader.read(*first[1])


def test_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path / "archive"))
    archive.write(create_df(spark, [], SCHEMA))
    assert_rows_equal(
        resolve_revisits(
            archive.fetch(create_df(spark, PAGES[:1], SCHEMA)), ["payload"]
        ),
        [],
    )
