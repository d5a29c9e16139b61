"""Web archives in the WARC 1.1 format, with revisit records for duplicate payloads and a capture index.

Each record is a separate gzip member, so standard tools can read the files and any record can
be fetched by byte range. Records are serialized and parsed by column expressions; Python only
handles the file I/O.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyweave.llm.batches import map_partition_rows
from keyweave.llm.capture_index import LOCATION_COLUMNS, LOCATION_SCHEMA, CaptureIndex
from keyweave.llm.members import MemberReader, write_members
from keyweave.llm.text import null_to_empty, to_utf8_bytes
from keyweave.llm.urls import reversed_host_key
from keyweave.plans.scratch import materialize
from keyweave.plans.skew import optimizer_barrier, salted_lookup
from keyweave.sources.filesystem import Folder

RESPONSE, REVISIT = "response", "revisit"
# The WARC profile for a revisit whose payload is identical to that of the record it refers to.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base-32 alphabets used by conv() and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HEADER_TERMINATOR = b"\r\n\r\n"
# Bounds memory use: a task buffers the key and location of each record until its file is complete.
MAX_RECORDS_PER_FILE = 250_000


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest of a payload in upper-case base 32."""

    def to_base32(hex_digits: Column) -> Column:
        groups = [
            F.lpad(F.conv(F.substring(hex_digits, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)

    return F.transform(F.array(F.sha1(payload)), to_base32)[0]


class WebArchive:
    """A WARC archive stored under ``path``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._records = f"{self._folder.uri()}/warc"
        self.index = CaptureIndex(spark, f"{path}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        file_bytes: int = 2**31,
        block_lines: int = 256,
    ) -> None:
        """Write and index a new archive with one record per ``(page_id, url, html)`` row.

        The payload is the UTF-8 encoded HTML; null is treated as empty. Among pages with identical payloads,
        the one with the largest ``(page_id, url)`` is written as a response and the others as revisits; nulls
        sort first. Rows that match on all three columns produce duplicate records. A null id omits its
        header, a null URL is written as empty, and line breaks in a URL are percent-encoded. Other
        columns are ignored. Payloads are never truncated, and empty input produces a valid, empty archive.

        A file is closed once its records exceed ``file_bytes`` uncompressed. A failed task may leave an
        orphaned file, but the index only references files from successful tasks.
        """
        if self._folder.exists():
            raise FileExistsError(f"{self._folder.uri()} exists already")
        records_uri = self._records

        def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
            def iter_file_records(first_row: tuple, keys: list[str]) -> Iterator[bytes]:
                remaining_bytes = file_bytes
                for key, record in chain([first_row], rows):
                    keys.append(key)
                    yield record
                    remaining_bytes -= len(record)
                    if remaining_bytes <= 0 or len(keys) == MAX_RECORDS_PER_FILE:
                        return

            for first_row in rows:
                keys: list[str] = []
                locations = write_members(
                    records_uri, ".warc.gz", iter_file_records(first_row, keys)
                )
                yield from ((key, *location) for key, location in zip(keys, locations))

        record = _serialize_record(captured_at or datetime.now(timezone.utc))
        records = _with_original_capture(pages).select(
            reversed_host_key("url").alias("key"), record.alias("record")
        )
        captures = materialize(
            map_partition_rows(records, write_files, f"key string, {LOCATION_SCHEMA}"),
            "captures",
        )
        self.index.write(captures, block_lines)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return one record for each capture whose canonical URL matches that of an input ``url``.

        The columns are ``(page_id, url, record_type, record_id, refers_to_id, declared_digest, payload)``.
        A revisit's payload is null; see ``resolve_revisits``.
        """
        keys = urls.select(reversed_host_key("url").alias("low")).distinct()
        return self._read(keys.withColumn("high", F.concat("low", F.lit("\0"))))

    def fetch_domain(self, domain: str) -> DataFrame:
        """Return the records of a host and all its subdomains, with the same schema as ``fetch``."""
        host = F.substring_index(reversed_host_key(F.lit(f"://{domain}")), ")", 1)
        # The host prefix is followed by ")" in the host's own keys, and by "," in those of its subdomains.
        prefixes = self._spark.range(1, numPartitions=1).select(
            host.alias("host"), F.explode(F.lit([")", ","]))
        )
        return self._read(
            prefixes.selectExpr(
                "host || col AS low", "host || chr(ascii(col) + 1) AS high"
            )
        )

    def _read(self, key_ranges: DataFrame) -> DataFrame:
        records_uri = self._records

        def read_records(locations: Iterator[tuple]) -> Iterator[tuple]:
            with MemberReader(records_uri) as reader:
                for location in locations:
                    header, _, payload = (
                        reader.read(*location)
                        .removesuffix(_HEADER_TERMINATOR)
                        .split(_HEADER_TERMINATOR, 2)
                    )
                    yield header, payload

        locations = (
            self.index.lookup(key_ranges)
            .select(*LOCATION_COLUMNS)
            .sortWithinPartitions(*LOCATION_COLUMNS)
        )
        records = map_partition_rows(
            locations, read_records, "header binary, payload binary"
        )
        fields = F.str_to_map(
            F.col("header").cast("string"), F.lit("\r\n"), F.lit(": ")
        )
        return records.select(fields.alias("f"), "payload").selectExpr(
            "bigint(f['Page-ID']) AS page_id",
            "f['WARC-Target-URI'] AS url",
            "f['WARC-Type'] AS record_type",
            "f['WARC-Record-ID'] AS record_id",
            "f['WARC-Refers-To'] AS refers_to_id",
            "substring_index(f['WARC-Payload-Digest'], ':', -1) AS declared_digest",
            f"if(f['WARC-Type'] = '{RESPONSE}', payload, NULL) AS payload",
        )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that response's page id as ``refers_to``.

    Derive narrow columns from the payloads first. They remain null if the response is not in ``records``.
    """
    records = materialize(records, "records")
    responses, revisits = (
        records.filter(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    response_values = responses.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisit_counts = revisits.groupBy("refers_to_id").agg(
        F.count("*").alias("_revisits")
    )
    originals = materialize(
        revisit_counts.join(response_values, "refers_to_id").distinct(), "originals"
    )
    resolved = salted_lookup(
        revisits.drop(*columns), originals, "refers_to_id", "_revisits"
    )
    return responses.unionByName(resolved.drop("_revisits"), allowMissingColumns=True)


def _with_original_capture(pages: DataFrame) -> DataFrame:
    """Add each page's payload ``digest`` and, for duplicate payloads, the ``original`` capture."""
    df = pages.select(
        F.col("page_id").cast("bigint"),
        null_to_empty("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    df = optimizer_barrier(df.withColumn("digest", payload_digest("payload")))
    digest_groups = df.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    return salted_lookup(
        df, materialize(digest_groups.filter("n > 1"), "shared-payloads"), "digest", "n"
    )


def _serialize_record(captured_at: datetime) -> Column:
    """Serialize a page as a binary WARC record, omitting headers with null values."""
    page = F.struct("page_id", "url")
    original = F.col("original")
    payload_size = F.length("payload")
    is_revisit = original.isNotNull() & (original != page)
    date = F.lit(captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_newlines(page["url"]),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _escape_newlines(original["url"])
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(payload_size),
    }
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(
        _build_header_block("WARC/1.1", headers),
        http_header,
        payload,
        F.lit(_HEADER_TERMINATOR),
    )


def _build_header_block(start_line: str, headers: dict[str, Column]) -> Column:
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _escape_newlines(url: Column) -> Column:
    return F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _record_id(page: Column) -> Column:
    """Return a name-based UUID, so a revisit can reference its response without coordination between tasks."""
    name_hash = F.md5(
        F.concat_ws(
            " ", "digest", null_to_empty(page["page_id"].cast("string")), page["url"]
        )
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
