"""Write web pages as WARC archives and read them back.

Payloads longer than a segment are split: the first part is in the record itself, the
others in continuation records that name it as their origin.  Pages are stored as the
server sent them, with a chunked body.  Reading groups continuation records by their
origin, puts them in order, checks the total length and removes the chunk framing.
Pages with the same payload are stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import tables
from tripyard.session import fresh_work_dir
from tripyard.sources.tables import read_table

VERSION = b"WARC/1.1"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes, size: int = 8192) -> bytes:
    parts = [b"%x\r\n%b\r\n" % (len(body[i : i + size]), body[i : i + size]) for i in range(0, len(body), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(data: bytes) -> bytes:
    """Remove chunk framing: chunk extensions and trailing headers are skipped."""
    parts, at = [], 0
    while True:
        end = data.index(b"\r\n", at)
        size = int(data[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(data[end + 2 : end + 2 + size])
        at = end + 2 + size
        if len(parts[-1]) != size or data[at : at + 2] != b"\r\n":
            raise ValueError("chunk does not have its stated length")
        at += 2


def http_payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked\b", head) else body


def _record(kind: str, name: str, block: bytes, **fields: object) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": "1970-01-01T00:00:00Z"} | {
        k.replace("_", "-"): v for k, v in fields.items() if v is not None
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    return b"%b\r\n%bContent-Length: %d\r\n\r\n%b" % (VERSION, head, len(block), block)


def page_records(name: str, url: str, payload: bytes, same_as: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The record of a page, without the two line breaks that end it, and its continuations."""
    # A line break in an address would end the field.
    shown = {"WARC_Target_URI": re.sub(r"[\r\n]+", "%0A", url) if url else None, "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}"}
    if same_as is not None:
        block = _HTTP + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _record("revisit", name, block, WARC_Refers_To=f"<{same_as}>", WARC_Profile=_SAME_PAYLOAD, **shown)
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record("response", name, block, **shown)
        return
    yield _record("response", name, block[:segment_bytes], WARC_Segment_Number=1, **shown)
    cuts = range(segment_bytes, len(block), segment_bytes)
    for number, cut in enumerate(cuts, 2):
        total = len(block) if cut == cuts[-1] else None
        origin = {"WARC_Segment_Origin_ID": f"<{name}>", "WARC_Segment_Number": number, "WARC_Segment_Total_Length": total}
        yield _record("continuation", f"{name}/{number}", block[cut : cut + segment_bytes], **origin)


def write_archives(pages: DataFrame, out: str, min_revisit_bytes: int = 0, segment_bytes: int = 16_384) -> None:
    """Write one record per row (page_id, url, html), gzip-compressed, below ``out``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest page_id keeps the payload.  A null html is an empty payload.  Rows that
    repeat an id and its payload are repeated in the archive; page ids are integers.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    pages = pages.withColumn("digest", F.sha1("payload"))
    shared = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("holder"), F.min("page_id").alias("other")).where("holder <> other").drop("other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                records = []
                for page, url, payload, digest, holder in zip(*(c.to_pylist() for c in batch.slice(k, 500).columns), strict=True):
                    name = lambda page_id: f"urn:page:{page_id}:{digest}"
                    same_as = None if holder is None or holder == page else name(holder)
                    records += page_records(name(page), url, payload, same_as, segment_bytes)
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    rows = pages.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "holder")
    records = rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    # Two line breaks end every record; the writer puts them there.
    records.write.option("maxRecordsPerFile", 10_000).text(out, compression="gzip", lineSep="\r\n\r\n")


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        begin, length = end + 4, int(fields["content-length"])
        yield fields, content[begin : begin + length]
        at = begin + length + 4


def _unzipped(content: bytes) -> bytes:
    """An archive as it is, or from one or many gzip members."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) + content


def _number(text: str | None) -> int | None:
    return int(text) if text is not None else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """record_id, uri, record_type, refers_to, payload_bytes, payload_digest and payload of
    every response and revisit below ``path``.

    A payload is null for revisits; its length and digest are those the record states.
    Other payloads are checked against their digest.  Missing segments and wrong
    lengths are errors.
    """
    names = ["record_id", "uri", "record_type", "refers_to", "digest", "number", "total", "block"]
    kinds = [pa.string()] * 5 + [pa.int64()] * 2 + [pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for f, block in parse_records(_unzipped(content.as_py())):
                    if f["warc-type"] in ("response", "revisit", "continuation"):
                        number = _number(f.get("warc-segment-number"))
                        name = f.get("warc-segment-origin-id", f["warc-record-id"])
                        row = (name, f.get("warc-target-uri"), f["warc-type"], f.get("warc-refers-to"), f.get("warc-payload-digest"))
                        rows.append((*row, number, _number(f.get("warc-segment-total-length")), block))
                    if len(rows) >= 1000:
                        yield batch_of(rows, names, kinds)
                        rows = []
                yield batch_of(rows, names, kinds)

    def batch_of(rows: list, names: list, kinds: list) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, uri, kind, refers_to, digest, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == "revisit":
                    length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", block)[1])
                    rows.append((name, uri, kind, refers_to, length, digest.removeprefix("sha1:"), None))
                    continue
                payload = http_payload(block)
                own = payload_digest(payload)
                if digest and digest != f"sha1:{own}":
                    raise ValueError(f"payload of {name} does not have its stated digest")
                rows.append((name, uri, kind, refers_to, len(payload), own, payload))
            yield batch_of(rows, out_names, [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()])

    out_names = ["record_id", "uri", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    schema = "record_id string, uri string, record_type string, refers_to string, digest string, number long, total long, block binary"
    files = spark.read.format("binaryFile").load(path).select("content")
    records = tables.saved(files.mapInArrow(parse, schema), "archive-records")

    head = ["record_id", "uri", "record_type", "refers_to", "digest"]
    parts = F.sort_array(F.collect_list(F.struct("number", "block")))
    whole = records.where("number IS NOT NULL").groupBy("record_id").agg(
        *(F.max(c).alias(c) for c in ("uri", "refers_to", "digest", "total")),
        F.max(F.when(F.col("record_type") != "continuation", F.col("record_type"))).alias("record_type"),
        parts.alias("parts"),
        F.count_if(F.col("number") == 1).alias("copies"),
    )
    # Rows written several times have several equal copies of each segment.
    first = F.filter("parts", lambda part, i: (i == 0) | (part["number"] != F.col("parts")[i - 1]["number"]))
    whole = whole.withColumn("parts", first)
    block = F.array_join(F.transform("parts", lambda part: part["block"].cast("string")), "").cast("binary")
    whole = whole.withColumn("block", block).withColumn("last", F.element_at("parts", -1)["number"])
    complete = (F.size("parts") == F.col("last")) & (F.octet_length("block") == F.col("total"))
    checked = F.when(complete, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("incomplete segments of "), "record_id")))
    whole = whole.select(*head, checked.alias("block"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col")
    records = records.where("number IS NULL").select(*head, "block").union(whole)
    return records.mapInArrow(
        decode,
        "record_id string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and return what they say of each page.
    Pages without an id are archived, too."""
    out = fresh_work_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), out)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+):", 1).try_cast("long")
    return read_archives(spark, out).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
