"""WARC archives as a Spark data source.

Writing makes one archive per task, each record compressed as its own gzip
member. Reading plans one partition per group of archive files, parses a
record's header first and, when pushed-down predicates on the header columns
already rule the record out or payloads are not wanted, passes over the payload
without keeping or decoding it. Plain ``.warc`` files are skipped over by
seeking.

Schema of both directions: ``record_id``, ``record_type``, ``target_uri``,
``record_date``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and
``payload``. A revisit record stores no payload; its digest and length are those
of the full payload.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

HEADERS = {  # column: WARC header field
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
SCHEMA = (
    "record_id string, record_type string, target_uri string, record_date string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
ARROW_SCHEMA = pa.schema(
    [(name, pa.int64() if name == "payload_bytes" else pa.string()) for name in HEADERS]
    + [("payload", pa.binary())]
)
IN_BRACKETS = ("record_id", "refers_to")
PARTITION_BYTES = 32 << 20  # compressed
BATCH_BYTES = 4 << 20
SKIP_BYTES = 1 << 20


def _filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI; ``file:/x``, ``file:///x`` and plain paths are alike."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(row: dict, written_at: str) -> bytes:
    """One record: header lines, an empty line, the payload and two line ends.

    A record without a date gets the time at which it was written, as the format
    requires one; revisits name the profile that they follow. Line breaks inside a header value become spaces, since a header line ends at them.
    """
    payload = row["payload"] or b""
    row = {**row, "record_date": row["record_date"] or written_at}
    lines = ["WARC/1.1"]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    for column, field in HEADERS.items():
        if row[column] is not None:
            value = " ".join(str(row[column]).splitlines())
            lines.append(f"{field}: <{value}>" if column in IN_BRACKETS else f"{field}: {value}")
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_header(file: io.BufferedIOBase) -> tuple[dict, int] | None:
    """The next record's header columns and block length; None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
    fields = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    length = int(fields["content-length"])
    row = {column: fields.get(field.lower()) for column, field in HEADERS.items()}
    for column in IN_BRACKETS:
        if row[column] is not None:
            row[column] = row[column].removeprefix("<").removesuffix(">")
    row["payload_bytes"] = int(row["payload_bytes"] or length)
    return row, length


def matches(row: dict, filters: list[Filter]) -> bool:
    """Whether a record's header satisfies every pushed-down predicate."""
    for f in filters:
        value = row[f.attribute[0]]
        if value is None:
            return False
        if isinstance(f, EqualTo) and value != f.value:
            return False
        if isinstance(f, In) and value not in f.value:
            return False
        if isinstance(f, StringStartsWith) and not value.startswith(f.value):
            return False
    return True


@dataclass
class Files(InputPartition):
    """Archive files that one task reads."""

    paths: tuple[str, ...]


@dataclass
class Written(WriterCommitMessage):
    """The archive that one successful task attempt has left under a hidden name."""

    name: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.filters = path, payloads, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over comparisons of header columns with values; Spark applies the others."""
        for f in filters:
            header = len(f.attribute) == 1 and f.attribute[0] in HEADERS if hasattr(f, "attribute") else False
            if header and isinstance(f, EqualTo | In | StringStartsWith):
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        system, path = _filesystem(self.path)
        found = system.get_file_info(pyarrow.fs.FileSelector(path, recursive=True))
        found = [
            f
            for f in found
            if f.type == pyarrow.fs.FileType.File
            and f.base_name.endswith((".warc", ".warc.gz"))
            and not f.base_name.startswith((".", "_"))
        ]
        groups: list[list[str]] = []
        room = 0
        for f in sorted(found, key=lambda f: f.path):
            if f.size > room or not groups:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(f.path)
            room -= f.size
        return [Files(tuple(g)) for g in groups] or [Files(())]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _filesystem(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                file = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                while header := parse_header(file):
                    row, length = header
                    if not matches(row, self.filters):
                        self._skip(file, length)
                        continue
                    if self.payloads and row["record_type"] != "revisit":
                        row["payload"] = file.read(length)
                        held += length
                    else:
                        self._skip(file, length)
                        row["payload"] = None
                    rows.append(row)
                    if held > BATCH_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    @staticmethod
    def _skip(file: io.BufferedIOBase, length: int) -> None:
        if isinstance(file, gzip.GzipFile):
            while length > 0:
                length -= len(file.read(min(length, SKIP_BYTES))) or length
        else:
            file.seek(length, 1)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, overwrite: bool):
        if overwrite:
            raise ValueError("archives are only added to a folder, never overwritten")
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = _filesystem(self.path)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with system.open_output_stream(posixpath.join(path, f".{name}"), compression=None) as file:
            for batch in iterator:
                for i in range(batch.num_rows):
                    row = {column: batch.column(column)[i].as_py() for column in ARROW_SCHEMA.names}
                    file.write(gzip.compress(record_bytes(row, now), compresslevel=1, mtime=0))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        """Show the archives of the successful attempts; those of lost attempts stay hidden."""
        system, path = _filesystem(self.path)
        for message in messages:
            if message is not None:
                system.move(posixpath.join(path, f".{message.name}"), posixpath.join(path, message.name))

    def abort(self, messages: list[Written | None]) -> None:
        system, path = _filesystem(self.path)
        for message in messages:
            if message is not None:
                system.delete_file(posixpath.join(path, f".{message.name}"))


class WarcSource(DataSource):
    """Options: ``path`` (a folder) and ``payloads`` (``false`` reads headers only)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, one row per record."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records with the columns of the source's schema as archives in ``path``."""
    records.sparkSession.dataSource.register(WarcSource)
    columns = [F.col(field.split()[0]).cast(field.split()[1]) for field in SCHEMA.split(", ")]
    records.select(*columns).write.format("warc").mode("append").save(path)


def mark_revisits(pages: DataFrame, firsts: DataFrame) -> DataFrame:
    """Turn pages into records; a page whose payload ``firsts`` lists under another page revisits it."""
    refers_to = F.when(F.col("first_page") != F.col("page_id"), F.col("first_page"))
    return pages.join(firsts, "payload_digest", "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(refers_to.isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("record_date"),
        F.concat(F.lit("urn:page:"), refers_to.cast("string")).alias("refers_to"),
        F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"),
        "payload_bytes",
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
    )


def page_records(pages: DataFrame, stage, min_bytes: int = 1000) -> DataFrame:
    """One WARC record per page, with equal payloads stored once.

    ``pages`` needs page_id, url and html. The payload is the html in UTF-8, empty
    for null. Of pages with equal payloads of at least ``min_bytes`` bytes the one
    with the largest page_id is a response and the others revisit it; smaller
    payloads are always stored. ``stage`` writes an intermediate table and reads
    it back: the table of repeated payloads is small beside the pages, and as a
    written table its join can be broadcast or split by its measured size.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("bigint")})
    firsts = (
        pages.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("first_page"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "first_page")
    )
    return mark_revisits(pages, stage(firsts))
