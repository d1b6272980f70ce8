r"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block, whose second line names the fields of
all later header lines: five in version 1, ten in version 2. Each record is one
header line, then as many bytes as its last field declares. The converter reads
records by these lengths and derives what WARC wants and ARC lacks: record ids,
ISO timestamps, record types and payload digests. Equal payloads are stored
once, as a response; later captures become revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import fresh_work_path

VERSION_1 = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard one for URLs
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
HEADER_LIKE = re.compile(rb"\n(?=[A-Za-z][A-Za-z0-9+.-]*:[^\n]* [0-9]+\r?\n)")
GZIP, PIECE = b"\x1f\x8b", 1 << 16
FRAME_ROWS = 256
RECORD = (
    "record_id string, record_type string, target_uri string, date string, ip string, content_type string, "
    "http_header binary, payload binary, payload_bytes long, payload_digest string"
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(stamp: str) -> str:
    """An ARC date (up to 14 digits) as WARC writes it; missing parts are the earliest."""
    digits = re.sub(r"\D", "", stamp)[:14]
    year, rest = digits[:4].ljust(4, "0"), digits[4:] + "0101000000"[len(digits[4:]) :]
    return f"{year}-{rest[0:2]}-{rest[2:4]}T{rest[4:6]}:{rest[6:8]}:{rest[8:10]}Z"


def decompressed_pieces(archive: bytes) -> Iterator[bytes]:
    """What all gzip members of an archive hold, piece by piece, as far as they go; an archive that isn't gzipped comes as it is."""
    if not archive.startswith(GZIP):
        yield archive
    at = 0
    while archive.startswith(GZIP, at):
        member, out = zlib.decompressobj(wbits=31), GZIP
        while not member.eof and (at < len(archive) or out):
            piece = archive[at : at + PIECE]  # so that what follows a member is never copied as a whole
            yield (out := member.decompress(piece, 16 * PIECE))
            at += len(piece) - len(member.unused_data if member.eof else member.unconsumed_tail)
        while archive.startswith(b"\0", at):
            at += 1


def decompressed(archive: bytes) -> bytes:
    return b"".join(decompressed_pieces(archive))


def in_frames(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """The rows as small tables, so that an archive's records are never all held at once."""
    names = [field.split()[0] for field in schema.split(", ")]
    while some := list(islice(rows, FRAME_ROWS)):
        yield pd.DataFrame(some, columns=names)


def header_values(archive: bytes, at: int, fields: list[str]) -> list[str] | None:
    """The values of the header line at a place, the last being the content's length; None if it can't be read."""
    line_end = archive.find(b"\n", at)
    line = archive[at : max(line_end, at)].decode("utf-8", "replace")
    values = line.rstrip("\r").rsplit(" ", len(fields) - 1)
    is_version = line.startswith("filedesc://")
    if is_version:
        values = line.split()
    return values if values and values[-1].isdecimal() and (is_version or len(values) == len(fields)) else None


def next_header(archive: bytes, at: int, fields: list[str]) -> int:
    """Where the next line after a place starts that is a header beyond doubt, with a URL and a date; or the archive's end."""
    for found in HEADER_LIKE.finditer(archive, at):
        values = header_values(archive, found.end(), fields)
        if values and re.fullmatch("[0-9]{4,14}", dict(zip(fields, values)).get("Archive-date", "")):
            return found.end()
    return len(archive)


def arc_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, content) of each record after the version block.

    Where a header line can't be read, all bytes up to the next one that can are
    a record without fields. A content cut off by the file's end is given as far
    as it goes.
    """
    fields, at = VERSION_1, 0
    while at < len(archive):
        if archive[at : at + 1] == b"\n":
            at += 1
            continue
        values = header_values(archive, at, fields)
        if values is None:
            following = next_header(archive, at, fields)
            yield at, {}, archive[at:following].removesuffix(b"\n") if following < len(archive) else archive[at:]
            at = following
            continue
        start = archive.find(b"\n", at) + 1
        content = archive[start : start + int(values[-1])]
        if archive.startswith(b"filedesc://", at):
            named = content.split(b"\n")[1:2]
            fields = named[0].decode("utf-8", "replace").split() if named and named[0] else VERSION_1
        else:
            yield at, dict(zip(fields, values)), content
        at = start + int(values[-1])


def to_warc_record(archive_name: str, offset: int, fields: dict[str, str], content: bytes) -> tuple:
    """The columns of RECORD. HTTP contents are responses, all others (say DNS answers) resources."""
    header_end = content.find(b"\r\n\r\n") + 4 if content.startswith(b"HTTP/") else 0
    header, payload = (content[:header_end], content[header_end:]) if header_end > 3 else (b"", content)
    place = f"{archive_name}#{offset}"
    return (
        f"<urn:uuid:{uuid.uuid5(NAMESPACE, place)}>", "response" if header else "resource",
        fields.get("URL", f"arc:{place}"), iso_date(fields.get("Archive-date", "")), fields.get("IP-address", "0.0.0.0"),
        fields.get("Content-type", "application/octet-stream"), header, payload, len(payload), sha1_base32(payload),
    )


def convert_arc(archives: DataFrame, name_col: str = "path", content_col: str = "content") -> DataFrame:
    """All records of ARC files, plain or gzipped, as given by Spark's binaryFile source, with the columns of RECORD.

    Record ids derive from the archive's name and the record's place in its
    plain form, so that a repeated run gives the same. Null or empty archives have no records.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, archive in zip(batch["name"], batch["content"]):
                found = arc_records(decompressed(archive or b""))
                yield from in_frames((to_warc_record(name or "", *record) for record in found), RECORD)

    return archives.select(F.col(name_col).alias("name"), F.col(content_col).alias("content")).mapInPandas(convert, RECORD)


def mark_revisits(records: DataFrame, order: Column | None = None, min_bytes: int = 0) -> DataFrame:
    """records with refers_to; of equal payloads only the first keeps its payload, the others become revisits.

    First is the smallest order (by default the date), then the smallest record
    id. Resources, and payloads under min_bytes, are never revisits.

    Payloads aren't needed to decide: repeated digests are found from the other
    columns and written, so that Spark knows their size and sends them to the
    records wherever they are few enough.
    """
    ranked = records.withColumn("_order", F.col("date") if order is None else order)
    may_repeat = (F.col("record_type") == "response") & (F.col("payload_bytes") >= min_bytes)
    firsts = ranked.where(may_repeat).groupBy("payload_digest").agg(
        F.min(F.struct(F.col("_order").isNull(), "_order", "record_id"))["record_id"].alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    path = fresh_work_path(records.sparkSession, "repeated-payloads")
    firsts.where("_n > 1").select("payload_digest", "_first").write.parquet(path)
    firsts = records.sparkSession.read.parquet(path)
    repeats = may_repeat & (F.col("_first") != F.col("record_id"))
    return (
        ranked.join(firsts, "payload_digest", "left")
        .withColumn("refers_to", F.when(repeats, F.col("_first")))
        .withColumn("record_type", F.when(F.col("refers_to").isNotNull(), "revisit").otherwise(F.col("record_type")))
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
        .select(*records.columns, "refers_to")
    )


def _one_line(value: str) -> str:
    return re.sub(r"[\r\n]+", " ", value)


def warc_record(record) -> bytes:
    """A record of mark_revisits as WARC/1.0 writes it, but for the last line feed."""
    content = record.http_header + (record.payload or b"")
    is_http = record.record_type != "resource"
    headers = {
        "WARC-Type": record.record_type, "WARC-Record-ID": record.record_id, "WARC-Date": record.date,
        "WARC-Target-URI": _one_line(record.target_uri), "WARC-IP-Address": record.ip,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": f"application/http; msgtype=response" if is_http else _one_line(record.content_type),
        "Content-Length": str(len(content)),
    }
    if record.record_type == "revisit":
        headers |= {"WARC-Refers-To": record.refers_to, "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.0\r\n{lines}\r\n".encode() + content + b"\r\n\r"


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records as gzipped WARC files into the new folder path, one file per partition."""

    def serialise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"record": [warc_record(record) for record in batch.itertuples()]})

    lines = records.mapInPandas(serialise, "record binary")
    lines.select(F.col("record").cast("string")).write.option("compression", "gzip").text(path)


def warc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, content) of each record of a WARC file, plain or gzipped."""
    pieces, data = decompressed_pieces(archive), bytearray()
    while True:
        searched = 0
        while (header_end := data.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(data) - 3)
            if (piece := next(pieces, None)) is None:
                return
            data += piece
        lines = data[:header_end].decode().split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, value in (line.split(":", 1) for line in lines)}
        start = header_end + 4
        end = start + int(headers["content-length"])
        while len(data) < end + 4 and (piece := next(pieces, None)) is not None:
            data += piece
        yield headers, bytes(data[start:end])
        del data[: end + 4]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """What the WARC files in a folder hold, one row per record.

    record_id, record_type, target_uri, date, refers_to, http_header (text),
    payload_bytes and payload_digest: measured on stored payloads, and as
    declared for revisits, which have none.
    """
    schema = (
        "record_id string, record_type string, target_uri string, date string, refers_to string, "
        "http_header string, payload_bytes long, payload_digest string"
    )

    def measured(headers: dict[str, str], content: bytes) -> tuple:
        http_end = content.find(b"\r\n\r\n") + 4 if headers.get("content-type", "").startswith("application/http") else 0
        http, payload = content[:http_end].decode("latin-1"), content[http_end:]
        size, digest = len(payload), sha1_base32(payload)
        if headers["warc-type"] == "revisit":
            declared = re.search(r"(?i)^content-length: *(\d+)", http, re.MULTILINE)
            size = int(declared[1]) if declared else None
            digest = headers["warc-payload-digest"].removeprefix("sha1:")
        return (
            headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri"), headers["warc-date"],
            headers.get("warc-refers-to"), http, size, digest,
        )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (content for batch in batches for content in batch["content"]):
            yield from in_frames((measured(*record) for record in warc_records(archive)), schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, schema)
