"""Writing pages to WARC archives and reading them back.

Archives are written and read by Spark's text source with the blank lines that
end a record as separator, so they may lie in any store Spark reaches. A record
longer than a segment goes on in continuation records, which are grouped by the
record they continue and put together again when read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmspark.operators.materialize import require_checkpoint_dir

BREAK = b"\r\n\r\n"
#: Content of one chunk of a chunked transfer.
CHUNK = 16_384
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "url": "WARC-Target-URI", "page": "X-Page-ID",
    "response_page": "X-Refers-To-Page-ID", "digest": "WARC-Payload-Digest", "segment": "WARC-Segment-Number",
    "origin": "WARC-Segment-Origin-ID", "total": "WARC-Segment-Total-Length",
}
RECORDS = ", ".join(f"{name} string" for name in FIELDS) + ", block binary"


def to_chunks(payload: bytes) -> bytes:
    """The payload framed for chunked transfer."""
    parts = [payload[k : k + CHUNK] for k in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """The payload of a chunked transfer; raises if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError(f"chunk of {size} bytes isn't closed")
        parts.append(body[end + 2 : at])
        at += 2


def record_name(page_id: int | None, url: str | None, digest: str) -> str:
    """The id of a page's record. Equal rows share it; nothing else does."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{url}').urn}>"


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, revisits: bool, response: dict | None, segment: int) -> Iterator[bytes]:
    """The WARC records of a page, without the blank lines that end them. ``response`` holds page_id and url of the one it may repeat."""
    clean_url = "".join(c for c in url or "" if c >= " ")
    name = record_name(page_id, url, digest)
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    fields = {
        "WARC-Type": "revisit" if revisits else "response", "WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": clean_url, "X-Page-ID": "" if page_id is None else page_id, "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if revisits:
        fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": record_name(response["page_id"], response["url"], digest), "X-Refers-To-Page-ID": response["page_id"]}
        block = head + b"Content-Length: %d\r\n\r\n" % len(payload)
    else:
        block = head + b"Transfer-Encoding: chunked\r\n\r\n" + to_chunks(payload)
    parts = [block[k : k + segment] for k in range(0, len(block), segment)]
    for number, part in enumerate(parts, 1):
        if number > 1:
            own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}/{number}').urn}>"
            fields = {k: fields[k] for k in ("WARC-Date", "WARC-Target-URI")} | {
                "WARC-Type": "continuation", "WARC-Record-ID": own, "WARC-Segment-Origin-ID": name,
            }
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = number
        if number == len(parts) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        fields["Content-Length"] = len(part)
        yield b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + part


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 1000, segment: int = 100_000) -> None:
    """Write a record per row of page_id, url and html to gzipped archives in a new folder.

    Payloads are the UTF-8 bytes of html, null as none. Of rows with equal
    payloads of ``least_revisit`` bytes or more, those with the largest page_id
    are responses and the others revisits of it (null ids come last). Blocks
    over ``segment`` bytes are segmented. Other columns are not read.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = (
        rows.filter(F.length("payload") >= least_revisit).groupBy("digest")
        .agg(F.count("*").alias("n"), F.max(F.struct("page_id", "url")).alias("response")).filter("n > 1").drop("n")
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (c.to_pylist() for c in batch.columns)
            for row in zip(*columns, strict=True):
                for record in page_records(*row, segment):
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], names=["record"])

    revisits = F.col("response.page_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response.page_id"))
    records = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", revisits.alias("revisits"), "response")
    text = records.mapInArrow(build, "record binary").select(F.col("record").cast("string"))
    text.write.option("lineSep", BREAK.decode()).option("compression", "gzip").text(folder)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of archives that come in order, cut at each ``BREAK``."""
    held: list[bytes] = []
    need = size = 0
    fields: dict[str, str] | None = None

    def parsed() -> Iterator[tuple]:
        nonlocal held, need, size, fields
        while size >= need:
            data = b"".join(held)
            if fields is None:
                end = data.find(BREAK)
                if end < 0:
                    held, need = [data], size + 1
                    return
                lines = data[:end].decode("utf-8", "replace").split("\r\n")
                if not lines[0].startswith("WARC/"):
                    raise ValueError(f"no WARC record begins with {lines[0][:80]!r}")
                fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
                data = data[end + 4 :]
                need = int(fields["Content-Length"]) + 4
            else:
                yield (*(fields.get(f) for f in FIELDS.values()), data[: need - 4])
                data, fields, need = data[need:], None, 1
            held, size = [data], len(data)

    for batch in batches:
        rows = []
        for piece in batch.column(0):
            held += [piece.as_py(), BREAK]
            size += len(held[-2]) + 4
            rows += parsed()
        columns = zip(*rows, strict=True) if rows else [[]] * (len(FIELDS) + 1)
        kinds = [pa.string()] * len(FIELDS) + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*FIELDS, "block"])
    if fields is not None or b"".join(held).strip():
        raise ValueError("an archive ends within a record")


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the payload and its full length and digest to HTTP records."""
    for batch in batches:
        payloads, sizes, digests = [], [], []
        for kind, block, digest in zip(*(batch.column(c).to_pylist() for c in ("record_type", "block", "digest")), strict=True):
            head, _, body = block.partition(BREAK)
            fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
            if fields.get(b"transfer-encoding") == b"chunked":
                body = from_chunks(body)
            known = digest.removeprefix("sha1:")
            if kind != "revisit" and hashlib.sha1(body).hexdigest() != known:
                raise ValueError(f"payload differs from its digest {known}")
            payloads.append(None if kind == "revisit" else body)
            sizes.append(int(fields[b"content-length"]) if kind == "revisit" else len(body))
            digests.append(known)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page", "url", "record_type", "response_page")), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(payloads, pa.binary())],
            names=["page", "url", "record_type", "response_page", "payload_bytes", "payload_digest", "payload"],
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in gzipped archives: page_id, url, record_type, refers_to, payload_bytes, payload_digest and payload.

    Segments are put together in order of their numbers. A missing segment, a
    length that differs, broken framing or a wrong digest raises. A revisit has
    no payload of its own; refers_to is the page_id of the one it repeats.
    """
    pieces = spark.read.option("lineSep", BREAK.decode()).text(folder).select(F.col("value").cast("binary"))
    records = pieces.mapInArrow(_records, RECORDS)
    whole = records.filter("segment is null").select("page", "url", "record_type", "response_page", "digest", "block")
    part = F.struct(F.col("segment").cast("int").alias("segment"), "page", "url", "record_type", "response_page", "digest", "total", "block")
    joined = (
        records.filter("segment is not null")
        .groupBy(F.coalesce("origin", "record_id").alias("origin"), F.col("segment").cast("int").alias("number"))
        # Equal rows give equal segments, as often as there are rows.
        .agg(F.first(part).alias("part"), F.count("*").alias("rows"))
        .groupBy("origin").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.max("rows").alias("rows"))
        .select(F.expr("parts[0]").alias("first"), F.expr("parts[size(parts) - 1].total").cast("long").alias("total"),
                F.expr("aggregate(parts, cast('' as binary), (all, part) -> concat(all, part.block))").alias("block"), "rows")
        .withColumn("block", F.when(F.length("block") == F.col("total"), F.col("block")).otherwise(
            F.raise_error(F.lit("a segmented record differs from its total length"))))
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .select("first.page", "first.url", "first.record_type", "first.response_page", "first.digest", "block")
    )
    read = whole.union(joined).mapInArrow(
        _payloads, "page string, url string, record_type string, response_page string, payload_bytes long, payload_digest string, payload binary"
    )
    number = lambda c: F.when(F.col(c) != "", F.col(c)).cast("long")
    return read.select(
        number("page").alias("page_id"), "url", "record_type", number("response_page").alias("refers_to"), "payload_bytes", "payload_digest", "payload"
    )


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages table written to archives in the session's shared folder and read back, with digests for payloads."""
    folder = f"{require_checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
