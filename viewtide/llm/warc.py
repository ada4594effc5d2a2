"""Write pages as WARC archives and read archives back, segments included.

A payload over SEGMENT_BYTES is cut into a first record and continuation
records.  Reading groups continuation records by the identifier of their
origin, orders them by segment number, checks their total length and decodes
the chunked transfer framing of the response.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.common import table
from viewtide.session import broadcast_below, run_dir, staged

VERSION = "WARC/1.1"
SEGMENT_BYTES = 256 * 1024
CHUNK_BYTES = 32 * 1024
FILE_BYTES = 16 * 1024 * 1024
LEAST_SHARED_BYTES = 1000
BROADCAST_PAGES = 2_000_000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
RECORD = "record_id string, type string, target_uri string, refers_to string, origin_id string, segment int, total_length long, block binary"


def _cut(data: bytes, size: int) -> list[bytes]:
    """Pieces of at most `size` bytes that do not break a UTF-8 character."""
    pieces, at = [], 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and end > at + 4 and data[end] & 0xC0 == 0x80:
            end -= 1
        pieces.append(data[at:end])
        at = end
    return pieces


def http_response(payload: bytes) -> bytes:
    """A response with the payload in chunked transfer framing."""
    chunks = b"".join(b"%X\r\n%b\r\n" % (len(c), c) for c in _cut(payload, CHUNK_BYTES))
    return _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunks + b"0\r\n\r\n"


def http_payload(response: bytes) -> bytes | None:
    """The payload of a response; None if the framing is broken."""
    head, found, body = response.partition(b"\r\n\r\n")
    if not found:
        return None
    if not re.search(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked\b", head):
        return body
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.match(rb"\s*([0-9A-Fa-f]+)", body[at:line]) if line >= 0 else None
        if not size:
            return None
        length, at = int(size[1], 16), line + 2
        if length == 0:
            return b"".join(parts)
        if body[at + length : at + length + 2] != b"\r\n":
            return None
        parts.append(body[at : at + length])
        at += length + 2


def _record(kind: str, record_id: str, block: bytes, **fields: str | None) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z"}
    named |= {"WARC-" + k.replace("_", "-"): v for k, v in fields.items() if v is not None}
    named |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "\r\n".join([VERSION, *(f"{k}: {v}" for k, v in named.items()), "", ""]).encode() + block


def _page_records(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> Iterator[bytes]:
    payload = (html or "").encode("utf-8", "replace")
    digest = "sha1:" + hashlib.sha1(payload).hexdigest()
    own = f"urn:page:{page_id}" if page_id is not None else f"urn:sha1:{hashlib.sha1(repr((url, html)).encode('utf-8', 'replace')).hexdigest()}"
    uri = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url is not None else None
    if refers_to is not None:
        yield _record("revisit", own, _HTTP + b"\r\n", Target_URI=uri, Payload_Digest=digest, Refers_To=f"<urn:page:{refers_to}>", Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return
    response = http_response(payload)
    parts = _cut(response, SEGMENT_BYTES)
    yield _record("response", own, parts[0], Target_URI=uri, Payload_Digest=digest, Segment_Number="1" if len(parts) > 1 else None)
    for number, part in enumerate(parts[1:], 2):
        total = str(len(response)) if number == len(parts) else None
        yield _record("continuation", f"{own}:{number}", part, Target_URI=uri, Segment_Origin_ID=f"<{own}>", Segment_Number=str(number), Segment_Total_Length=total)


def write_archives(spark: SparkSession, pages: DataFrame, path: str) -> None:
    """Write `pages` (page_id, url, html) as gzipped WARC files of about FILE_BYTES below `path`.

    Of pages with equal payloads of at least LEAST_SHARED_BYTES, the one with
    the greatest page_id is written in full; the others are revisit records
    that refer to it.  Null html is an empty payload; pages without a page_id
    are always written in full.
    """
    pages = pages.select("page_id", "url", "html")
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    facts = staged(spark, pages.select("page_id", size.alias("bytes"), F.when(size >= LEAST_SHARED_BYTES, F.sha1(F.col("html").cast("binary"))).alias("digest")), "digests")
    shared = facts.filter("digest is not null and page_id is not null")
    kept = shared.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("least < refers_to").drop("least")
    revisits = staged(spark, shared.join(kept, "digest").filter("page_id != refers_to").select("page_id", "refers_to").distinct(), "revisits")
    total = facts.agg(F.sum("bytes")).first()[0] or 0

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records: list[bytes] = []
            for page in batch.itertuples(index=False):
                ids = [None if pd.isna(i) else int(i) for i in (page.page_id, page.refers_to)]
                records += _page_records(ids[0], page.url, page.html, ids[1])
            yield pd.DataFrame({"record": records})

    marked = pages.join(broadcast_below(revisits, revisits.count(), BROADCAST_PAGES), "page_id", "left")
    records = marked.mapInPandas(build, "record binary").repartition(int(total // FILE_BYTES) + 1, F.xxhash64("record"))
    # A record ends with two line ends, which the text writer puts after each row.
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive file, gzipped as a whole, record by record, or not at all."""
    while data[:2] == b"\x1f\x8b":
        plain, rest = [], data
        while rest[:2] == b"\x1f\x8b":
            member = zlib.decompressobj(31)
            plain.append(member.decompress(rest))
            rest = member.unused_data
        data = b"".join(plain)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length, begin = int(fields.get("content-length", 0)), end + 4
        bare = {k: v.strip("<>") for k, v in fields.items()}
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        yield (
            bare.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), bare.get("warc-refers-to"),
            bare.get("warc-segment-origin-id"), int(number) if number else None, int(total) if total else None, data[begin : begin + length],
        )
        at = begin + length


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, type, target_uri, refers_to, payload) of the response and revisit records below `path`.

    Segmented records are put together again; payload is null if a segment is
    missing, the total length is wrong or the transfer framing is broken.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    names = [f.split()[0] for f in RECORD.split(", ")]

    def records(segmented: bool):
        def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for content in batch["content"]:
                    found = [r for r in parse_archive(content) if (r[5] is not None) == segmented and r[1] in ("response", "revisit", "continuation")]
                    frame = pd.DataFrame(found, columns=names)
                    yield frame.astype({"segment": "Int32", "total_length": "Int64"})

        return files.mapInPandas(parse, RECORD)

    whole = records(False).withColumn("parts", F.array(F.struct(F.lit(1).alias("segment"), "block"))).withColumn("total_length", F.octet_length("block").cast("long"))
    origin = F.coalesce("origin_id", "record_id").alias("record_id")
    first = F.col("segment") == 1
    joined = records(True).groupBy(origin).agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in ("type", "target_uri", "refers_to")],
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total_length").alias("total_length"),
    )
    columns = ["record_id", "type", "target_uri", "refers_to", "parts", "total_length"]

    @F.pandas_udf("binary")
    def payload(parts: pd.Series, total: pd.Series) -> pd.Series:
        def one(pieces, length):
            block = b"".join(p["block"] for p in pieces)
            numbers = [p["segment"] for p in pieces]
            return http_payload(block) if length == len(block) and numbers == list(range(1, len(numbers) + 1)) else None

        return pd.Series([one(p, t) for p, t in zip(parts, total)], dtype="object")

    return whole.select(columns).unionByName(joined.select(columns)).select("record_id", "type", "target_uri", "refers_to", payload("parts", "total_length").alias("payload"))


def run_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's payload and kind of record."""
    path = run_dir(spark, "archives")
    write_archives(spark, table(spark, data_dir, "pages"), path)

    def page(column: str):
        return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    found = read_archives(spark, path).select(
        page("record_id").alias("page_id"), "type", page("refers_to").alias("refers_to"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    found = staged(spark, found, "records")
    own = found.filter("type = 'response'").select("page_id", "payload_bytes", "payload_digest")
    seen = found.filter("type = 'revisit'").select("page_id", "refers_to").join(own.withColumnRenamed("page_id", "refers_to"), "refers_to", "left")
    kind = F.lit("response").alias("record_type")
    return own.select("*", kind, F.lit(None).cast("long").alias("refers_to")).unionByName(seen.select("page_id", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), "refers_to"))
