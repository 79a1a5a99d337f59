"""WARC archives: from one gzip stream per file to one gzip member per record.

``write_archives`` puts pages into archives that are each compressed as a whole,
as simple crawlers leave them. Nothing inside such a file can be reached without
inflating all that comes before it. ``normalise`` inflates each archive once,
rewrites every record as a gzip member of its own and writes the place of each
member to an index beside it. On the way it can turn records whose payload is
kept elsewhere into revisits, which hold no payload. ``read_archives`` then reads
members by their place.

A task holds one record at a time. Page contents never go through a shuffle;
only page ids and digests do. Each attempt at a task writes files of its own, and
only those of accepted attempts are listed in the results.

A null page id or address is left out of the record. White space and control
characters in addresses are percent-encoded. A null page has an empty payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import time
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from amity.llm.files import open_folder, open_random
from amity.llm.text import stored
from amity.session import scratch_path

#: Bytes of records after which a new archive is begun.
ARCHIVE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The written archives are read once; the normalised ones are kept.
DRAFT_LEVEL, KEPT_LEVEL = 1, 6
BATCH = 1000

RECORDS = pa.schema([("archive", pa.string()), ("record", pa.int64()), ("page_id", pa.int64()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
MEMBERS = pa.schema([("archive", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())])
CONTENTS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                      ("refers_to", pa.int64()), ("payload", pa.binary())])


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as it stands in an archive; its length header is set here."""
    lines = [f"{k}: {v}" for k, v in {**headers, "Content-Length": str(len(block))}.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, date: str) -> bytes:
    """A response record for one page."""
    headers = {"WARC-Type": "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(
            r"[\s\x00-\x1f\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)
    headers |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}",
                "Content-Type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record_bytes(headers, http.encode() + payload)


def read_record(stream) -> tuple[dict[str, str], bytes] | None:
    """The next record of an inflated archive; None at its end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no record begins with {line[:40]!r}")
    headers = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode().partition(":")
        headers[name.strip()] = value.strip()
    size = int(headers.pop("Content-Length"))
    block = stream.read(size)
    if len(block) < size:
        raise ValueError("the archive ends inside a record")
    return headers, block


def as_revisit(headers: dict[str, str], block: bytes, page_id: int | None) -> tuple[dict[str, str], bytes]:
    """The record without its payload, which the record of ``page_id`` has."""
    headers = headers | {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _name(page_id)}
    return headers, block[:block.index(b"\r\n\r\n") + 4]


class Draft:
    """An archive under construction, compressed as one stream."""

    def __init__(self, folder: str):
        store, root = open_folder(folder)
        name = f"draft-{uuid.uuid4().hex}.warc.gz"
        self.path = f"{folder}/{name}"
        self.out = store.open_output_stream(f"{root}/{name}", compression=None)
        self.gzip = zlib.compressobj(DRAFT_LEVEL, wbits=31)
        self.size = self.records = 0

    def add(self, record: bytes) -> int:
        """Append a record; its number in the archive."""
        self.out.write(self.gzip.compress(record))
        self.size, self.records = self.size + len(record), self.records + 1
        return self.records - 1

    def close(self) -> None:
        self.out.write(self.gzip.flush())
        self.out.close()


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a response record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Gives the ``archive`` and number of each record, its page id and the digest
    and size of its payload. An empty table writes no archive.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches):
        draft = None
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(batch.column(c) for c in ("page_id", "url", "html"))):
                if draft and draft.size >= ARCHIVE_BYTES:
                    draft.close()
                    draft = None
                draft = draft or Draft(folder)
                payload = (html.as_py() or "").encode()
                number = draft.add(page_record(page_id.as_py(), url.as_py(), payload, date))
                rows.append((draft.path, number, page_id.as_py(), digest(payload), len(payload)))
            yield _batch(rows, RECORDS)
        if draft:
            draft.close()

    return stored(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        write, "archive string, record long, page_id long, payload_digest string, payload_bytes long"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repeated_payloads(records: DataFrame) -> DataFrame:
    """``archive``, ``record`` and ``refers_to`` of all but one record of each payload.

    The record with the largest page id keeps the payload.
    """
    place = F.struct("page_id", "archive", "record")
    kept = stored(records.groupBy("payload_digest", "payload_bytes").agg(F.max(place).alias("kept"), F.count("*").alias("n"))
                  .where("n > 1"))
    return (records.join(kept, ["payload_digest", "payload_bytes"]).where(place != F.col("kept"))
            .select("archive", "record", F.col("kept.page_id").alias("refers_to")))


def normalise(archives: DataFrame, revisits: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Rewrite every record of every ``archive`` as a gzip member of its own.

    ``revisits`` names records to rewrite without payload (see
    ``repeated_payloads``). Gives the new ``archive`` with its numbers of records
    and bytes; ``<archive>.offsets`` holds where each member begins, and the end,
    as little-endian 64-bit integers. A damaged archive raises an error.
    """
    spark = archives.sparkSession
    folder = folder or scratch_path(spark, "warc")
    work = archives.select("archive").distinct()
    if revisits is None:
        work = work.withColumn("revisits", F.expr("cast(array() as array<struct<record: long, refers_to: long>>)"))
    else:  # no more entries than the archive has records
        lists = revisits.groupBy("archive").agg(F.collect_list(F.struct("record", "refers_to")).alias("revisits"))
        work = work.join(lists, "archive", "left")

    def rewrite(batches):
        store, root = open_folder(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            elsewhere = {r["record"]: r["refers_to"] for r in row["revisits"] or ()}
            name, places = f"{uuid.uuid4().hex}.warc.gz", [0]
            with (open_random(row["archive"]) as source, gzip.GzipFile(fileobj=source) as stream,
                  store.open_output_stream(f"{root}/{name}", compression=None) as out):
                while (record := read_record(stream)) is not None:
                    number = len(places) - 1
                    if number in elsewhere:
                        record = as_revisit(*record, elsewhere[number])
                    packer = zlib.compressobj(KEPT_LEVEL, wbits=31)
                    member = packer.compress(record_bytes(*record)) + packer.flush()
                    out.write(member)
                    places.append(places[-1] + len(member))
            with store.open_output_stream(f"{root}/{name}.offsets") as index:
                index.write(np.array(places, dtype="<i8").tobytes())
            yield _batch([(f"{folder}/{name}", len(places) - 1, places[-1])], MEMBERS)

    return stored(_one_task_each(work).mapInArrow(rewrite, "archive string, n_records long, n_bytes long"))


def _one_task_each(archives: DataFrame) -> DataFrame:
    """Deal archives out evenly, as each is much work and few bytes in a table."""
    return archives.repartition(max(1, int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def read_members(archive: str, first: int, last: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records ``first`` up to ``last`` of a normalised archive, found by its index."""
    with open_random(f"{archive}.offsets") as index, open_random(archive) as members:
        places = np.frombuffer(index.read_at(8 * (last - first + 1), 8 * first), dtype="<i8").tolist()
        for start, end in zip(places, places[1:]):
            yield read_record(io.BytesIO(gzip.decompress(members.read_at(end - start, start))))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the ``normalise``d archives.

    Gives page id, address, ``record_type``, digest and size of the full payload,
    the page that a revisit ``refers_to``, and the payload (null for revisits, or
    without ``with_payload``). Digests and sizes of responses are taken from the
    payload itself.
    """
    def read(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            for first in range(0, row["n_records"], BATCH):
                rows = []
                for headers, block in read_members(row["archive"], first, min(first + BATCH, row["n_records"])):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["WARC-Type"] == "revisit"
                    size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
                    rows.append((
                        _page(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                        headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
                        size, _page(headers.get("WARC-Refers-To")),
                        payload if with_payload and not revisit else None))
                yield _batch(rows, CONTENTS)

    return _one_task_each(archives.select("archive", "n_records")).mapInArrow(
        read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
              "refers_to long, payload binary")
