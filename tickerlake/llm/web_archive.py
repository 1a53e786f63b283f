"""Web pages as WARC records inside ZIP archives.

An archive is a ZIP file with two stored members: the WARC file, each record
compressed on its own, and an index of record positions.  A page whose payload
another record holds already becomes a short revisit record.  Readers find the
members through the ZIP directory and fetch records by range.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import urllib.parse
import uuid
import zipfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import bound_batches, slices
from tickerlake.llm.files import attempt_path, open_input, open_output
from tickerlake.llm.zip_members import stored_members
from tickerlake.session import materialize

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An archive is closed once its records take this many bytes; readers fetch about this many at once.
ARCHIVE_BYTES, READ_BYTES = 256 << 20, 4 << 20


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id & (1 << 64) - 1)}>"


def _page_id(record_id: str) -> int:
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 64) if number >> 63 else number


def warc_record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of record ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record that :func:`warc_record` made; ``payload`` is null for a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "url": urllib.parse.unquote(fields["WARC-Target-URI"]),
        "payload": None if revisit else payload,
        "payload_bytes": length,
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields["WARC-Refers-To"]) if revisit else None,
    }


class ArchiveWriter:
    """Writes one archive as a stream; the index is written when it closes."""

    def __init__(self, path: str):
        self.path, self.size, self._index = path, 0, []
        self._out = open_output(path)
        self._zip = zipfile.ZipFile(self._out, "w", zipfile.ZIP_STORED)
        self._records = self._zip.open(RECORDS, "w", force_zip64=True)

    def add(self, url: str, date: str, record: bytes) -> None:
        packed = gzip.compress(record, 1, mtime=0)
        self._records.write(packed)
        place = {"offset": self.size, "length": len(packed), "filename": "data.warc.gz"}
        self._index.append(f"{urllib.parse.quote(url, safe='')} {date} {json.dumps(place)}\n")
        self.size += len(packed)

    def close(self) -> dict:
        self._records.close()
        self._zip.writestr(INDEX, "".join(self._index))
        self._zip.close()
        self._out.close()
        return {"path": self.path, "records": len(self._index), "bytes": self.size}


def _write(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    date, writer = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), None
    for batch in slices(batches, "payload"):
        for row in batch.to_pylist():
            writer = writer or ArchiveWriter(attempt_path(folder, ".zip"))
            writer.add(row["url"], date, warc_record(**row, date=date))
            if writer.size >= ARCHIVE_BYTES:
                yield pa.RecordBatch.from_pylist([writer.close()])
                writer = None
    if writer:
        yield pa.RecordBatch.from_pylist([writer.close()])


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 1000) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to archives under ``folder``.

    Of pages with equal payloads of at least ``revisit_from`` bytes the one with
    the largest page_id is a response and the others revisit it; all smaller
    ones are responses.  Null html is an empty payload, a null url an empty
    one; repeated rows are written each, those of the largest page_id as
    responses; an empty table gives no archive; other columns are ignored.
    Returns the manifest: path, records and bytes of each archive.
    """
    bound_batches(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    digests = materialize(
        rows.where(F.length("payload") >= revisit_from).select("page_id", F.sha1("payload").alias("digest")), "web_archive/digests"
    )
    responses = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("alike"))
    revisits = (
        digests.join(responses.where("alike > 1").drop("alike"), "digest")
        .where("page_id < refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    # The digest guards against a page_id that comes with several payloads.
    told = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left")
    written = told.select("page_id", "url", "payload", "refers_to").mapInArrow(
        lambda batches: _write(batches, folder), "path string, records long, bytes long"
    )
    return materialize(written, "web_archive/manifest")


def _records(path: str) -> Iterator[dict]:
    file = open_input(path)
    members = {m.name: m for m in stored_members(file)}
    records, index = members[RECORDS], members[INDEX]
    lines = file.read_at(index.size, index.offset).decode().splitlines()
    places = [json.loads(line.split(" ", 2)[2]) for line in lines]
    first = 0
    while first < len(places):
        start = places[first]["offset"]
        last = first
        while last < len(places) and places[last]["offset"] < start + READ_BYTES:
            last += 1
        stop = places[last - 1]["offset"] + places[last - 1]["length"]
        held = file.read_at(stop - start, records.offset + start)
        for place in places[first:last]:
            at = place["offset"] - start
            yield parse_record(gzip.decompress(held[at : at + place["length"]]))
        first = last


SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            held, size = [], 0
            for record in _records(path):
                held.append(record)
                size += len(record["payload"] or b"")
                if size >= READ_BYTES or len(held) >= 5000:
                    yield pa.RecordBatch.from_pylist(held, SCHEMA)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, SCHEMA)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in a manifest: page_id, url, payload (null for a
    revisit), payload_bytes and payload_digest of the full payload, record_type and refers_to."""
    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(
        _read,
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )
