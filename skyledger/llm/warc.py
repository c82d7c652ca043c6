"""WARC archives of captured pages: written, read back and assembled into captures.

Each page becomes three records: the request, the response and its metadata,
tied together by their concurrent-to identifiers.  A page whose payload an
earlier one already has is written as a revisit without payload.  Archives are
plain text to Spark's writer and reader, with the record terminator as line
separator, so tasks write and read them on any storage and hold one record at a
time, however large the archive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.scratch import Scratch

#: Smaller payloads are always stored.
REVISIT_BYTES = 100
PAGES_PER_FILE = 1000
#: Most records, and about the most characters, that a task returns at once.
BATCH_RECORDS, BATCH_CHARACTERS = 4096, 16 << 20
_END = "\r\n"
#: The end of a record and the start of the next.
_NEXT = b"\r\n\r\nWARC/"


def _record(kind: str | Column, name: Column, headers: dict[str, Column], block: Column) -> Column:
    """One WARC record without its terminator; headers that are NULL are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    fields = {"WARC-Type": kind, "WARC-Record-ID": name, **headers, "Content-Length": F.octet_length(block)}
    lines = [F.concat(F.lit(f"{field}: "), value.cast("string"), F.lit(_END)) for field, value in fields.items()]
    return F.concat(F.lit(f"WARC/1.1{_END}"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(_END), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write (page_id, url, html) as compressed WARC files below ``path``.

    Of equal payloads of 100 bytes or more, that with the smallest page_id is
    stored; a page without page_id is always stored.  A NULL payload is empty.
    Every row is a capture of its own, also where page_id and url repeat: its
    identifier is drawn at random and stored before any record refers to it.
    """
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\x00-\x20]", "%20")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", url.alias("url"), html.alias("html")).withColumn("digest", F.sha2("html", 256))
    identifier = F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit("."), F.expr("uuid()"))
    scratch = Scratch(pages.sparkSession, "warc")
    rows = scratch.store(rows.withColumn("bytes", F.octet_length("html")).withColumn("capture", identifier), "pages", "zstd")
    # Digests are compared without the pages, and the originals are stored first,
    # so that a payload which very many pages have is split over tasks.
    large = rows.where((F.col("bytes") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select("capture", "page_id", "digest")
    originals = large.groupBy("digest").agg(F.min(F.struct("page_id", "capture")).alias("original"), F.max("page_id").alias("last"))
    originals = scratch.store(originals.where("original.page_id < last").drop("last"), "originals")
    revisits = large.join(originals, "digest").where("page_id > original.page_id").select("capture", "original")
    marked = rows.join(revisits, "capture", "left").withColumn("again", F.col("original").isNotNull())

    name = lambda part, capture="capture": F.concat(F.lit("<urn:capture:"), F.col(capture), F.lit(f":{part}>"))
    when = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = {"WARC-Date": when, "WARC-Target-URI": F.col("url")}
    linked = common | {"WARC-Concurrent-To": name("response")}
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("bytes").cast("string"), F.lit(_END * 2))
    request = _record("request", name("request"), linked | {"Content-Type": F.lit("application/http; msgtype=request")}, F.lit(f"GET / HTTP/1.1{_END * 2}"))
    response = _record(
        F.when(F.col("again"), "revisit").otherwise("response"),
        name("response"),
        common
        | {
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
            "WARC-Refers-To": F.when(F.col("again"), name("response", "original.capture")),
            "WARC-Profile": F.when(F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(F.col("again"), answer).otherwise(F.concat(answer, F.col("html"))),
    )
    metadata = _record("metadata", name("metadata"), linked | {"Content-Type": F.lit("application/warc-fields")}, F.concat(F.lit("pageId: "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    archive = marked.select(F.concat_ws(_END * 2, request, response, metadata).alias("value"))
    archive.write.option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)
    scratch.drop(rows, originals)


def parse_records(parts: Iterable[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers in lower case, block) of each record.

    ``parts`` are (file, bytes) in the order of the file, cut wherever a record
    seems to begin.  A block may hold such a place too, so parts are put together
    until a record has its stated length.  A record that its file cuts short is
    left out.
    """
    file, held, missing, headers = None, [], 0, {}
    for source, part in parts:
        if source == file and held:
            held += [_NEXT, part]
            missing -= len(_NEXT) + len(part)
        else:
            file, held = source, []
        while not held or missing <= 0:
            if held:
                whole = b"".join(held)
                size = len(whole) + missing
                yield headers, whole[:size]
                held = []
                if not whole.startswith(_NEXT, size):
                    break
                part = whole[size + len(_NEXT) :]
            head, _, block = part.partition(b"\r\n\r\n")
            lines = head.decode("utf-8", "replace").split("\r\n")[1:]
            headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            if "content-length" not in headers:
                break
            held, missing = [block], int(headers["content-length"]) - len(block)


def _read(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "concurrent_to", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "content"]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.string()]
    rows, held = [], 0

    def batch_of(rows: list) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    parts = ((file.as_py(), part.as_py()) for batch in batches for file, part in zip(batch.column("file"), batch.column("part")))
    for headers, block in parse_records(parts):
        kind, size, digest, text = headers["warc-type"], None, None, block
        if kind in ("response", "revisit"):
            http, _, text = block.partition(b"\r\n\r\n")
            size, digest = len(text), hashlib.sha256(text).hexdigest()
            if kind == "revisit":
                size = int(http.lower().partition(b"content-length:")[2].split()[0])
                digest = headers["warc-payload-digest"].removeprefix("sha256:")
        text = text.decode("utf-8", "replace") if with_payload or kind == "metadata" else None
        links = (headers.get(f"warc-{x}") for x in ("target-uri", "refers-to"))
        rows.append((headers["warc-record-id"], headers.get("warc-concurrent-to"), kind, *links, size, digest, text))
        held += len(text or "")
        if held > BATCH_CHARACTERS or len(rows) == BATCH_RECORDS:
            yield batch_of(rows)
            rows, held = [], 0
    yield batch_of(rows)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the WARC files below ``path``, one row each.

    Files are gzipped, as a whole or record by record.  Plain ones are read
    too, but Spark may cut a large one where a payload only looks like the
    start of a record.
    """
    schema = "record_id string, concurrent_to string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, content string"
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", _NEXT.decode()).text(path)
    parts = files.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("part"))
    return parts.mapInArrow(lambda batches: _read(batches, with_payload), schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with its ``request``, ``response`` and ``metadata`` records nested.

    Requests and metadata name the response they belong to in ``concurrent_to``.
    A part that is missing is NULL; of several of one kind the last by
    identifier stays.
    """
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    part = lambda *kinds: F.max(F.when(F.col("record_type").isin(*kinds), whole))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata")
    )


def captured_pages(spark: SparkSession, path: str) -> DataFrame:
    """page_id, payload size and digest, record type and the page a revisit refers to, from stored archives."""
    page = lambda name: F.regexp_extract(name, r"^<urn:capture:(-?\d+)\.", 1).try_cast("long")
    return assemble_captures(read_archives(spark, path, with_payload=False)).select(
        page("capture_id").alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type",
        page("response.refers_to").alias("refers_to"),
    )
