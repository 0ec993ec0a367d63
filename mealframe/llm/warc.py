"""Web archives in which a payload is stored once and revisits point to it.

Digests and lengths are compared, not pages: the headers are grouped by payload
digest, one record of each group keeps its payload, and the others become
revisit records with fresh headers. Archives are written and found again
through Spark, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.sources.tables import cut_lineage

MIN_SHARED_BYTES = 1000
RECORDS_PER_ARCHIVE = 10_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
RECORD_ID = "urn:page:"


def resolve_revisits(pages: DataFrame, id_col: str, payload_col: str,
                     min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Payload headers of every page: `id`, `digest`, `n_bytes` and `refers_to`.

    Of pages with equal payloads of at least `min_bytes`, the one with the
    largest id is the original; `refers_to` is its id on the others and null on
    all originals.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    heads = cut_lineage(pages.select(F.col(id_col).alias("id"), F.sha1(payload).alias("digest"),
                                     F.octet_length(payload).cast("long").alias("n_bytes")), "payload-headers")
    shared = (heads.where(F.col("n_bytes") >= min_bytes).groupBy("digest", "n_bytes")
              .agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return heads.join(shared, ["digest", "n_bytes"], "left").select(
        "id", "digest", "n_bytes", F.when(F.col("original") != F.col("id"), F.col("original")).alias("refers_to"))


def _field(name: str, value: Column) -> Column:
    """A header line, left out where the value is null; line breaks in it are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = MIN_SHARED_BYTES, date: datetime | None = None,
                   records_per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Write one WARC 1.1 record per page into gzipped archives in the new folder `path`.

    The payload is the text of `payload_col` in UTF-8; null counts as empty. A
    response record holds an HTTP message with the payload, a revisit record only
    headers. `id_col` is an integer that names the record. Each archive is one
    gzip stream of at most `records_per_archive` records. A page without an id
    is written under the name `none`; repeated rows are written each. Rows that share an
    id but not a payload are told apart by their payloads.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisits = resolve_revisits(pages, id_col, payload_col, min_bytes).where("refers_to is not null")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "n_bytes": F.octet_length("payload").cast("long")})
    rows = rows.join(revisits.distinct(), ["id", "digest", "n_bytes"], "left")
    again = F.col("refers_to").isNotNull()
    body = F.when(again, F.lit("")).otherwise(
        F.concat(F.lit(HTTP_HEAD), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"), F.col("payload")))
    name = F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit(">"))
    rows = rows.withColumn("body", body)
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _field("WARC-Record-ID", name), _field("WARC-Date", F.lit(when)), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        _field("WARC-Profile", F.when(again, F.lit(PROFILE))),
        _field("Content-Type", F.when(~again, F.lit("application/http;msgtype=response"))),
        _field("Content-Length", F.octet_length("body")), F.lit("\r\n"), F.col("body"), F.lit("\r\n"))
    # The writer's line separator is the last line break of each record.
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_archive).text(path))


def parse_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an open archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _named(value: str | None) -> int | None:
    name = (value or "").strip("<>").removeprefix(RECORD_ID)
    return int(name) if name.lstrip("-").isdigit() else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in `path`.

    Columns: `page_id`, `url`, `record_type`, `refers_to`, `payload_digest`,
    `payload_bytes` and `payload`. Digest and length are those of the payload as
    read. A revisit has no payload of its own: it gets both from the response
    that it refers to, and stays without them when that record is missing or its
    digest is another. Without `with_payload` the payloads are left out.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("digest", pa.string()), ("n_bytes", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for fields, block in parse_archive(gzip.open(io.BytesIO(content.as_buffer()))):
                    kind = fields.get("warc-type")
                    row = {"page_id": _named(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
                           "record_type": kind, "refers_to": _named(fields.get("warc-refers-to")),
                           "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}
                    if kind == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        row |= {"digest": hashlib.sha1(payload).hexdigest(), "n_bytes": len(payload),
                                "payload": payload if with_payload else None}
                        size += len(payload)
                    rows.append(row)
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, "page_id long, url string, record_type string, refers_to long, digest string, n_bytes long, "
               "payload binary")
    records = cut_lineage(records, "archive-records")
    wanted = records.where("refers_to is not null").select(F.col("refers_to").alias("original")).distinct()
    originals = records.where("record_type = 'response'").join(
        wanted, F.col("page_id") == F.col("original"), "left_semi").dropDuplicates(["page_id", "digest"]).select(
        F.col("page_id").alias("refers_to"), "digest", F.col("n_bytes").alias("original_bytes"))
    found = records.join(originals, ["refers_to", "digest"], "left")
    n_bytes = F.coalesce("n_bytes", "original_bytes")
    return found.select("page_id", "url", "record_type", "refers_to",
                        F.when(n_bytes.isNotNull(), F.col("digest")).alias("payload_digest"),
                        n_bytes.alias("payload_bytes"), "payload")
