"""WARC archives in which repeated payloads are revisit records.

Only headers are shuffled to find repeated payloads: by digest, with the number of
bytes and the page's id. Each record is then written with fresh headers, by
Spark's text writer, whose line separator is the blank lines that end a record.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import sized, stored

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
           "refers_to bigint, payload binary")


def _record_id(page_id: Column, digest: Column) -> Column:
    """A UUID made from a record's page and payload, the same in every run."""
    h = F.md5(F.concat_ws(":", page_id.cast("string"), digest).cast("binary"))
    cuts = [h.substr(a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; those with a null value are left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"))
                                 for name, value in fields])


def revisits(heads: DataFrame, least_bytes: int) -> DataFrame:
    """``_id``, ``_digest`` and ``_original`` of the pages whose payload of at
    least ``least_bytes`` bytes also belongs to a page with a larger id."""
    heads = heads.where(F.col("_bytes") >= least_bytes).groupBy("_id", "_digest").agg(F.lit(1))
    originals = heads.groupBy("_digest").agg(F.max("_id").alias("_original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return heads.join(originals, "_digest").where("not (_id <=> _original)").select("_id", "_digest", "_original")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, page_id: str = "page_id", url: str = "url",
                   html: str = "html", records_per_file: int = 10_000) -> None:
    """Write one WARC/1.1 record for each row to compressed archives in the new
    folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest id gets a response record and the others revisit records that refer to
    it; smaller payloads are always responses. A null payload is empty, a null or
    empty URL is written as ``about:blank``, and white space in one as ``%20``. A
    row without an id is never the original of one that has an id. Repeated rows
    give repeated records; other columns are not read."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = (pages.select(F.col(page_id).alias("_id"), F.col(url).alias("_url"), payload.alias("_payload"))
                 .withColumn("_digest", F.sha1("_payload")).withColumn("_bytes", F.octet_length("_payload")))
    again = sized(stored(revisits(rows.select("_id", "_digest", "_bytes"), least_bytes), "revisits")
                  .select(F.col("_id").alias("_again"), F.col("_digest").alias("_same"), "_original"))
    rows = rows.join(again, (F.col("_digest") == F.col("_same")) & F.col("_id").eqNullSafe(F.col("_again")), "left")
    revisit = F.col("_same").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", "text/html; charset=UTF-8"),
                                                         ("Content-Length", F.col("_bytes"))), F.lit(_END))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("_payload"))
    target = F.regexp_replace(F.coalesce(F.nullif(F.col("_url"), F.lit("")), F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.concat(F.lit("WARC/1.1\r\n"), _lines(
        ("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _record_id(F.col("_id"), F.col("_digest"))),
        ("WARC-Date", now),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "_digest")),
        ("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("_original"), F.col("_digest")))),
        ("Page-ID", F.col("_id")),
        ("Refers-To-Page-ID", F.when(revisit, F.col("_original"))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length(http) + F.octet_length(body))), F.lit(_END))
    record = F.concat(head.cast("binary"), http.cast("binary"), body).cast("string")
    (rows.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip")
         .option("maxRecordsPerFile", records_per_file).text(path))


def parse_archive(data: bytes):
    """The records of one compressed archive, as tuples of :data:`RECORDS`."""
    def fields(lines):
        return dict(line.split(": ", 1) for line in iter(lambda: lines.readline().decode().rstrip("\r\n"), ""))

    with gzip.GzipFile(fileobj=io.BytesIO(data)) as archive:
        while archive.readline():
            head = fields(archive)
            block = io.BytesIO(archive.read(int(head["Content-Length"])))
            archive.read(len(_END))
            block.readline()
            http = fields(block)
            number = lambda name: int(head[name]) if name in head else None
            yield (number("Page-ID"), head["WARC-Target-URI"], head["WARC-Type"], int(http["Content-Length"]),
                   head["WARC-Payload-Digest"].removeprefix("sha1:"), number("Refers-To-Page-ID"),
                   None if head["WARC-Type"] == "revisit" else block.read())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in a folder that :func:`write_archives` wrote;
    ``payload`` is null for revisits, whose size and digest are the original's."""
    def records(batches):
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for row in parse_archive(data.as_py()):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [f.split()[0] for f in RECORDS.split(", ")]
    types = [{"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]] for f in RECORDS.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(records, RECORDS)
