"""Web pages as WARC 1.1 archives, and archives as one row per capture.

Each capture is written as a transaction of three records: the request, the response and
metadata about the page. Request and metadata name the response in ``WARC-Concurrent-To``. A page
whose payload another page already has becomes a ``revisit`` record, which refers to that
page's response and holds the HTTP header alone.

Records are compressed one by one, as the format asks, in files of the form
``captures-<id>.warc.gz``. Reading does not rely on the order of records or on how they are dealt
out over files: transactions are put together by their identifiers.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatline.llm.storage import open_folder, small_text_batches, stored

KINDS = ("request", "response", "metadata")
RECORD = {"warc_type": pa.string(), "record_id": pa.string(), "concurrent_to": pa.string(), "refers_to": pa.string(),
          "target_uri": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}


def record_id(kind: str, page_id: int | None, key: str, copy: int = 0) -> str:
    """The record's identifier: a version 8 UUID of its kind, the page's id (of up to 62 bits) and a digest that tells captures apart.

    ``key`` stands for id, URL and payload, ``copy`` counts rows that agree in them.
    """
    mark = int(hashlib.sha256(f"{key} {copy}".encode()).hexdigest()[:28], 16)
    low, unnamed = (mark, 4) if page_id is None else (page_id, 0)
    number = mark >> 64 << 80 | 8 << 76 | (KINDS.index(kind) | unnamed) << 64 | 2 << 62 | low & (1 << 62) - 1
    return f"<urn:uuid:{uuid.UUID(int=number)}>"


def page_number(identifier: Column) -> Column:
    """The page id in an identifier made by ``record_id``; NULL for pages without one."""
    digits = F.replace(F.regexp_extract(identifier, "urn:uuid:([0-9a-f-]+)", 1), F.lit("-"), F.lit(""))
    number = F.conv(F.right(digits, F.lit(16)), 16, -10).cast("long")
    # Sixty-two bits with their sign: the two above mark the kind of identifier.
    return F.when(F.substring(digits, 16, 1) < "4", F.shiftright(F.shiftleft(number, 2), 2))


def write_archives(pages: DataFrame, folder: str, least_shared: int = 100) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder``; returns the names of the ``file``s.

    Every row is a capture of its own, also if rows share a ``page_id``, have none or are equal. The payload is the html in
    UTF-8; a missing one is empty. Of captures with equal payloads of at least ``least_shared`` bytes, one with the
    smallest id is the response and the others revisit it.
    """
    small_text_batches(pages.sparkSession)
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    digest = F.sha2("payload", 256)
    key = F.concat_ws(" ", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), digest, "url")
    pages = pages.withColumn("key", F.sha2(key.cast("binary"), 256))
    rows = stored(pages.select("key", "page_id", digest.alias("digest"), F.octet_length("payload").alias("size"))
                  .groupBy("key", "page_id", "digest", "size").agg(F.count("*").alias("copies")), "payload-digests")
    first = F.min(F.struct(F.isnull("page_id"), "page_id", "key"))
    shared = (rows.where(F.col("size") >= least_shared).groupBy("digest").agg(first.alias("holder"), F.sum("copies").alias("n"))
              .where("n > 1").select("digest", F.struct("holder.page_id", "holder.key").alias("holder")))
    # A very common payload makes one large key here; its rows are narrow, and Spark splits such a join.
    plan = rows.join(shared, "digest", "left").select("key", "digest", "copies", "holder")
    planned = pages.join(plan.hint("merge"), "key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, last = f"captures-{uuid.uuid4().hex}.warc.gz", None  # a repeated attempt writes another file
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page in batch.to_pylist():
                    # Equal rows lie next to each other, and the first stands for all. Should Spark part them, the same
                    # records are written again, under the same identifiers.
                    for copy in range(page["copies"] if page["key"] != last else 0):
                        out.write(b"".join(map(_compressed, _transaction(page, copy))))
                    last = page["key"]
        if last is not None:
            yield pa.RecordBatch.from_pydict({"file": [name]})

    return stored(planned.sortWithinPartitions("key").mapInArrow(write, "file string"), "archives")


def read_records(files: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """One row per WARC record of the ``file``s in ``folder``; ``payload=False`` leaves the payloads out.

    Size and digest are those of the payload in the record; for a revisit, whose record has none, they come
    from its headers.
    """
    columns = {name: kind for name, kind in RECORD.items() if payload or name != "payload"}
    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(f"{path}/{name}", compression=None) as source:
                for record in _records(gzip.open(io.BufferedReader(source, 1 << 20))):
                    size += len(record["payload"] or b"")
                    rows.append(record if payload else {k: record[k] for k in columns})
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(columns))
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, pa.schema(columns))

    files = files.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(
        read, ", ".join(f"{name} {names[kind]}" for name, kind in columns.items()))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join records to transactions: ``capture_id`` and the structs ``request``, ``response`` and ``metadata``.

    Request and metadata records belong to the response or revisit that they are concurrent to. What is missing
    of a transaction is null; of repeated records, the one with the smallest fields counts.
    """
    fields = F.struct(*(c for c in records.columns if c != "concurrent_to"))
    kind = F.when(F.col("warc_type") == "revisit", "response").otherwise(F.col("warc_type"))
    return (records.where(kind.isin(*KINDS))
            .groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(*(F.min(F.when(kind == k, fields)).alias(k) for k in KINDS)))


def _transaction(page: dict, copy: int) -> Iterator[bytes]:
    uri, payload, holder = _line(page["url"]), page["payload"], page["holder"]
    request, response, metadata = (record_id(kind, page["page_id"], page["key"], copy) for kind in KINDS)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    common = {"WARC-Target-URI": uri} if uri else {}
    digest = {"WARC-Payload-Digest": f"sha256:{page['digest']}"}
    yield _record("request", request, "application/http;msgtype=request",
                  f"GET {uri or '/'} HTTP/1.1\r\n\r\n".encode(), common | {"WARC-Concurrent-To": response})
    if holder is None or (holder["key"] == page["key"] and copy == 0):
        yield _record("response", response, "application/http;msgtype=response", http + payload, common | digest)
    else:
        yield _record("revisit", response, "application/http;msgtype=response", http, common | digest | {
            "WARC-Refers-To": record_id("response", holder["page_id"], holder["key"]),
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"})
    yield _record("metadata", metadata, "application/warc-fields",
                  _page_fields(page["page_id"]), common | {"WARC-Concurrent-To": response})


def _page_fields(page_id: int | None) -> bytes:
    return b"" if page_id is None else f"page-id: {page_id}\r\n".encode()


def _record(kind: str, identifier: str, content_type: str, block: bytes, headers: dict[str, str]) -> bytes:
    # Pages carry no time of capture, and equal input shall give equal archives.
    lines = {"WARC-Type": kind, "WARC-Record-ID": identifier, "WARC-Date": "1970-01-01T00:00:00Z",
             "Content-Type": content_type, "Content-Length": str(len(block)), **headers}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _line(text: str | None) -> str:
    """Text that fits in a header line."""
    return "".join(f"%{ord(c):02X}" if c <= " " else c for c in text or "")


def _compressed(record: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _records(source: gzip.GzipFile) -> Iterator[dict]:
    while source.readline():  # the version line
        headers = {}
        while line := source.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = source.read(int(headers["content-length"]))
        source.read(4)  # two line ends close a record
        kind, payload = headers["warc-type"], None
        size = digest = None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            if kind == "response":
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            else:
                size = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                digest, payload = headers["warc-payload-digest"].removeprefix("sha256:"), None
        yield {"warc_type": kind, "record_id": headers["warc-record-id"], "concurrent_to": headers.get("warc-concurrent-to"),
               "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
               "payload_bytes": size, "payload_digest": digest, "payload": payload}
