"""Web archives: pages written as WARC records, and records read back as whole payloads.

Long records are cut into segments.  Reading groups the segments by the record they continue, puts
them in order, checks the total length and decodes the chunked transfer framing.

Archives are written by Spark's text writer with the record separator as line separator, so they
go to any storage Spark knows and a lost task leaves no partial file.  They are gzip-compressed, hence
read from start to end by one task each; ``records_per_file`` bounds their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tasks import ship_code

_SEPARATOR = b"\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_CHUNK_BYTES = 8192
SEGMENT_BYTES = 256 * 1024
RECORDS_PER_FILE = 5000
_FIELDS = ["record_id", "type", "url", "digest", "refers_to", "segment", "total_length", "block"]
_BATCH_BYTES = 8_000_000
#: Payloads below this size are always stored whole.
SMALLEST_REVISIT_BYTES = 100


class ArchiveError(ValueError):
    """An archive record is damaged or incomplete."""


def chunked(payload: bytes, size: int = _CHUNK_BYTES) -> bytes:
    """A payload in HTTP's chunked transfer framing."""
    parts = [payload[start : start + size] for start in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked HTTP body; trailing fields after the last chunk are ignored."""
    parts, place = [], 0
    while True:
        line = framed.find(b"\r\n", place)
        try:
            size = int(framed[place:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or line + 2 + size > len(framed):
            raise ArchiveError("the chunked framing is damaged or cut short")
        if not size:
            return b"".join(parts)
        parts.append(framed[line + 2 : line + 2 + size])
        place = line + 4 + size


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows, each ending with its bytes, in frames of bounded size."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += len(row[-1]) + 100
        if size >= _BATCH_BYTES:
            yield pd.DataFrame(kept, columns=columns, dtype=object)
            kept, size = [], 0
    if kept:
        yield pd.DataFrame(kept, columns=columns, dtype=object)


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(key: object, serial: int, url: str | None, payload: bytes, digest: str, refers_to: object, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response followed by the segments that continue it.

    ``serial`` keeps the ids of records apart that share a key.
    """
    name = f"<urn:page:{key}:{serial}>"
    target = " ".join(url.split()) if url else None
    common = {"WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<urn:page:{refers_to}>"}, _HTTP_HEAD)
        return
    block = _HTTP_HEAD + chunked(payload)
    parts = [block[start : start + segment_bytes] for start in range(0, len(block), segment_bytes)]
    yield _record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1 if len(parts) > 1 else None}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{key}:{serial}:{number}>", "WARC-Date": common["WARC-Date"], "WARC-Segment-Number": number}
        yield _record({**fields, "WARC-Segment-Origin-ID": name, "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part)


def write_archives(
    pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", payload: str = "html",
    segment_bytes: int = SEGMENT_BYTES, records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per page into new archive files below ``path``, which must not exist.

    Of pages with equal payloads of at least ``SMALLEST_REVISIT_BYTES``, those with the smallest key
    hold the payload and all others refer to it.  Smaller payloads are always held.  A null payload
    counts as an empty one, and a null url is left out.  Keys are whole numbers; rows without one
    are written with their payload.
    """
    ship_code(pages.sparkSession)
    named = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(F.encode(payload, "UTF-8"), F.lit(b"")).alias("payload"))
    named = named.withColumn("digest", F.sha2("payload", 256))
    long_enough = named.where(F.octet_length("payload") >= SMALLEST_REVISIT_BYTES).select("key", "digest")
    first = long_enough.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("*").alias("uses")).where("uses > 1").drop("uses")
    revisits = long_enough.join(first, "digest").where("key > refers_to").select("key", "digest", "refers_to").distinct()
    rows = named.join(revisits, ["key", "digest"], "left")
    # A revisit needs no payload, so none is handed to Python for it.
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).withColumn("serial", F.monotonically_increasing_id())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for row in batch.astype({"key": "Int64", "refers_to": "Int64"}).itertuples():
                own = "none" if pd.isna(row.key) else int(row.key)
                other = None if pd.isna(row.refers_to) else int(row.refers_to)
                for record in page_records(own, row.serial, row.url, bytes(row.payload or b""), row.digest, other, segment_bytes):
                    yield (record,)

    records = rows.mapInPandas(lambda batches: _frames(write(batches), ["record"]), "record binary")
    writer = records.select(F.col("record").cast("string")).write.option("lineSep", _SEPARATOR.decode()).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record, from an archive cut at blank lines.

    A block may itself hold or end in line breaks, so it is taken by its length, not by the cuts.
    """
    held = bytearray()

    def more() -> bool:
        piece = next(pieces, None)
        if piece is not None:
            held.extend(piece + _SEPARATOR)
        return piece is not None

    while held or more():
        del held[: len(held) - len(held.lstrip(b"\r\n"))]
        if not held:
            continue
        end = held.find(_SEPARATOR)
        version, *lines = held[:end].decode("utf-8", "replace").split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        if not version.startswith("WARC/") or not fields.get("content-length", "").isdigit():
            raise ArchiveError("a record does not begin with a WARC header")
        start = end + len(_SEPARATOR)
        stop = start + int(fields["content-length"])
        while len(held) < stop:
            if not more():
                raise ArchiveError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, bytes(held[start:stop])
        del held[:stop]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of gzip-compressed archives: its header fields in use, and its block."""
    ship_code(spark)
    pieces = spark.read.option("lineSep", _SEPARATOR.decode()).text(path).select(F.col("value").cast("binary").alias("piece"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for fields, block in split_records(bytes(piece) for batch in batches for piece in batch["piece"]):
            origin = fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
            numbers = [int(fields[name]) if name in fields else None for name in ("warc-segment-number", "warc-segment-total-length")]
            yield origin, fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-payload-digest"), fields.get("warc-refers-to"), *numbers, block

    return pieces.mapInPandas(lambda batches: _frames(parse(batches), _FIELDS), "record_id string, type string, url string, digest string, refers_to string, segment long, total_length long, block binary")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Whole responses and revisits of archives: record_id, type, url, refers_to and payload.

    Only segmented records are shuffled, by the record they continue; each such group is one page.
    A missing segment, a wrong total length, damaged framing or a payload that differs from its
    digest stops the job.  The payload of a revisit is null.
    """
    records = read_records(spark, path)
    whole = records.where("segment IS NULL").select(*_FIELDS[:5], "block")
    columns = whole.columns
    parts = records.where("segment IS NOT NULL").groupBy("record_id").agg(
        *(F.max(name).alias(name) for name in ("url", "digest", "refers_to", "total_length")),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = []
            for name, total, own in zip(batch["record_id"], batch["total_length"], batch["parts"]):
                block = b"".join(bytes(part["block"]) for part in own)
                if [part["segment"] for part in own] != list(range(1, len(own) + 1)) or total != len(block):
                    raise ArchiveError(f"record {name} misses a segment or has a wrong total length")
                blocks.append(block)
            yield batch.drop(columns=["parts", "total_length"]).assign(type="response", block=blocks)[columns]

    joined = whole.unionByName(parts.mapInPandas(join, whole.schema))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads = []
            for kind, block in zip(batch["type"], batch["block"]):
                head, _, body = bytes(block).partition(_SEPARATOR)
                payloads.append(None if kind == "revisit" else unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
            yield batch.drop(columns="block").assign(payload=payloads)

    pages = joined.mapInPandas(decode, "record_id string, type string, url string, digest string, refers_to string, payload binary")
    intact = F.col("payload").isNull() | F.col("digest").isNull() | (F.col("digest") == F.concat(F.lit("sha256:"), F.sha2("payload", 256)))
    return pages.withColumn("payload", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload of "), "record_id")).cast("binary")))
