"""WARC archives: pages written as records, and a Spark data source that reads them.

Writing needs no files of its own: a record ends with two line ends, which is what
Spark's text writer puts after every row, so archives go wherever Spark can write.
Of pages with equal payloads only one is stored; the others refer to it.

Reading (`format("warc")`) plans one partition per group of files.  Filters on header
columns are applied once the headers of a record are parsed; the payload of a record
that they refuse, or that the schema leaves out, is skipped unread.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith
from pyspark.sql.types import StructType

LINE = "\r\n"
END = LINE + LINE
#: Columns that hold a header field as it is, by their names.
FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
          "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ", ".join(f"{name} string" for name in FIELDS) + ", payload_bytes long, payload binary"
#: Bytes of files that one task reads, and of payloads in one batch.
TASK_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


def base32_sha1(data: Column) -> Column:
    """Upper-case base-32 SHA-1, converted five hexadecimal digits at a time."""
    digits = (F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5))
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z",
                compression: str = "gzip") -> None:
    """Write a record per row of page_id, url, html to a new folder of archives.

    Of pages with equal html of at least `least_bytes` bytes, that with the largest
    page_id becomes a response and the others revisits of it; repeated rows of that
    page_id are all responses, and a missing page_id is less than any other.
    Missing html is empty.  White space in a url is percent-encoded; a missing one
    becomes about:blank.  Other columns are ignored.
    """
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), base32_sha1(html).alias("digest"))
    copies = (keyed.where(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept"))
    revisit = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size"), F.lit(END))
    block = F.concat("http", F.when(F.col("revisit"), "").otherwise(F.col("html")))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit("about:blank"))
    fields = F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("page_id"))), F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat_ws(LINE, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                                             F.concat(F.lit("WARC-Refers-To: "), urn(F.col("kept"))))),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    (keyed.join(copies, "digest", "left").withColumns({"revisit": revisit, "http": http}).withColumn("block", block)
     .select(F.concat(fields, F.lit(END), "block")).write.text(path, compression=compression, lineSep=END))


def read(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """The records of a file or folder; columns that `schema` leaves out are not decoded."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(schema).load(path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            field = FIELDS.get(f.attribute[0]) if isinstance(f, (EqualTo, In, StringStartsWith)) else None
            if field:
                self.tests.append((type(f).__name__, field, f.value))
            else:
                yield f

    def passes(self, header: dict[str, str]) -> bool:
        for kind, field, wanted in self.tests:
            value = header.get(field)
            if value is None or not (value.startswith(wanted) if kind == "StringStartsWith"
                                     else value in wanted if kind == "In" else value == wanted):
                return False
        return True

    def partitions(self) -> list[InputPartition]:
        """Files in groups of about TASK_BYTES; a larger file is a group of its own."""
        system, path = pa.fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(path)
        if found.type == pa.fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [found] if found.is_file else system.get_file_info(pa.fs.FileSelector(path, recursive=True))
        groups, size = [Files([])], 0
        for f in sorted(files, key=lambda f: f.path):
            if f.is_file and f.size and f.base_name[0] not in "._":
                if groups[-1].paths and size + f.size > TASK_BYTES:
                    groups.append(Files([]))
                    size = 0
                groups[-1].paths.append(f.path)
                size += f.size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = pa.fs.FileSystem.from_uri(self.path)
        names = self.schema.names
        types = [{"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string()) for n in names]
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                for record in records(gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20),
                                      self.passes, "payload" in names):
                    rows.append([record.get(FIELDS.get(n, n)) for n in names])
                    size += len(record.get("payload") or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), types)), names=names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), types)), names=names)


def header_fields(file: io.BufferedIOBase) -> dict[str, str]:
    """Fields up to the next empty line, by lower-case name."""
    fields = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def records(file: io.BufferedIOBase, passes, with_payload: bool) -> Iterator[dict]:
    """Records whose headers pass, as header fields with payload_bytes and, if wanted, payload.

    The payload of an HTTP message is what follows its own headers; a revisit has
    none but tells its length there.
    """
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        record = header_fields(file)
        block = file.tell()
        end = block + int(record["content-length"])
        if passes(record):
            http = {}
            if record.get("content-type", "").startswith("application/http"):
                file.readline()
                http = header_fields(file)
            record["payload_bytes"] = int(http.get("content-length", end - file.tell()))
            if with_payload and record["warc-type"] != "revisit":
                record["payload"] = file.read(end - file.tell())
            yield record
        file.seek(end)
