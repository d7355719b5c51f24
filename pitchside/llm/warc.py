"""Web archives (WARC): a writer for pages and a data source that reads them.

Archives are written by Spark's text writer: a record is one value and the
blank lines between records are the line separator. The reader plans groups
of whole files, takes equality and IN filters on header columns, reads a
record's headers first, and seeks past payloads that no one asked for.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

from pitchside.llm.batches import stored
from pitchside.session import new_work_dir

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SCHEMA = """record_id string, record_type string, target_uri string, refers_to string,
    payload_digest string, payload_bytes bigint, payload binary"""
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "payload_bytes": "payload-length",
}


def write_pages(pages: DataFrame, path: str, least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """One record per row of ``pages`` (page_id, url, html) under ``path``, a new folder.

    Of rows with equal payloads of ``least_bytes`` or more, that with the
    largest page_id is a response and the others revisit it; rows repeated with
    that very page_id are all responses, so that no payload hangs on the order of
    rows. Rows with a null page_id never stand for others. A null html is an empty
    payload, line breaks in a url become ``%20``, and no rows make an empty archive.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"),
                        F.octet_length(payload).alias("size"))
    # Equal payloads only; joined by its stored size: broadcast if small, else shuffled.
    copies = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    copies = stored(copies.where("n > 1 and first is not null").select("digest", "first"), "archive-copies")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    body = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nPayload-Length: "), F.col("size").cast("string"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body,
    )
    rows.join(copies, "digest", "left").select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


@dataclass
class FileGroup(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options, schema):
        self.uri, self.columns = options["path"], schema.names
        self.group_bytes = int(options.get("groupbytes", 64 << 20))
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self):
        system, path = fs.FileSystem.from_uri(self.uri)
        files = [f for f in system.get_file_info(fs.FileSelector(path, recursive=True))
                 if f.is_file and f.size and f.base_name[0] not in "._"]
        groups, held = [], self.group_bytes
        for f in sorted(files, key=lambda f: f.path):
            if held + f.size > self.group_bytes:
                groups.append(FileGroup([]))
                held = 0
            groups[-1].paths.append(f.path)
            held += f.size
        return groups or [FileGroup([])]  # Spark wants a partition even where there is nothing to read

    def read(self, partition):
        system, _ = fs.FileSystem.from_uri(self.uri)
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                yield from self.records(gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 18))

    def records(self, file):
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue  # blank lines between records
            head = {}
            while (line := file.readline().strip()):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                head[name.lower()] = value.strip()
            row = {c: head.get(h) for c, h in HEADERS.items()}
            row |= {c: v.strip("<>").removeprefix("urn:page:") for c in ("record_id", "refers_to") if (v := row[c])}
            row["payload_digest"] = (row["payload_digest"] or "").rpartition(":")[2] or None
            size = int(head.get("content-length", 0))
            row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
            if not all(row[c] in values for c, values in self.wanted):
                file.seek(size, 1)
                continue
            if "payload" in self.columns:
                block = file.read(size)
                http = head.get("content-type", "").startswith("application/http")
                row["payload"] = block.partition(b"\r\n\r\n")[2] if http else block
                if row["record_type"] != "revisit" and row["payload_digest"] and len(row["payload_digest"]) == 40:
                    if hashlib.sha1(row["payload"]).hexdigest() != row["payload_digest"].lower():
                        raise ValueError(f"record {row['record_id']}: payload and digest differ")
            else:
                file.seek(size, 1)
            yield tuple(row.get(c) for c in self.columns)


class WarcSource(DataSource):
    """``format("warc")``; columns as in ``SCHEMA``. Give ``schema()`` fewer
    columns to read less: without ``payload`` no payload is read."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options, schema)


def read_archives(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """Records of the archives under ``path``; .gz files are read too."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(schema).load(path)


def archived_pages(spark, folder: str) -> DataFrame:
    """Every page written to archives and read back, with payloads checked against their digests."""
    path = new_work_dir(spark, "archives")
    write_pages(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).select(
        F.col("record_id").try_cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"), "target_uri", F.octet_length("payload").alias("stored_bytes"),
    )
