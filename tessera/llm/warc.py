"""WARC archives with one Zstandard frame per record and a shared dictionary.

Web pages repeat the same mark-up over and over, which a frame of one page is
too short to profit from. A dictionary built from archived records makes up for
that, and each record can still be read on its own. Every file begins with a
skippable frame that holds the dictionary, so it can be read without anything
else.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import settled

DICTIONARY_FRAME = 0x184D2A5D
ENTRY_COLUMNS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
VISIBLE = "".join(map(chr, range(0x21, 0x7F)))
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    """The same URN for the same page; a page without id gets a random one."""
    return f"<{(uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}') if page_id is not None else uuid.uuid4()).urn}>"


def record(page: dict, date: str) -> bytes:
    """One page as a WARC record: a response, or a revisit of the page in ``refers_to``.

    Characters that a header line cannot hold are percent-encoded in the url. A
    revisit has the HTTP header but not the payload.
    """
    payload = (page["html"] or "").encode()
    url = quote(page["url"] or "about:blank", safe=VISIBLE)
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(page["refers_to"]),
            "Refers-To-Page-ID": page["refers_to"],
        }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the block of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def entry(data: bytes) -> tuple:
    """What ``ENTRY_COLUMNS`` names, read from one record.

    The digest of a response is computed from its payload, that of a revisit is
    the one it was stored under.
    """
    fields, block = parse_record(data)
    http, _, payload = block.partition(b"\r\n\r\n")
    page, refers_to = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), payload_digest(payload)
    else:
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return page and int(page), size, digest, fields["WARC-Type"], refers_to and int(refers_to)


def build_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A Zstandard dictionary of at most ``size`` bytes; without enough samples, their raw bytes."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_archive(out: io.IOBase, records: Iterator[bytes], dictionary: bytes) -> int:
    """Write the dictionary frame and one frame per record; returns the number of records."""
    packed = zstandard.compress(dictionary)
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    count = 0
    for data in records:
        out.write(compressor.compress(data))
        count += 1
    return count


def read_archive(source: io.IOBase, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The records of one archive, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(source.read(size)))
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    held = source.read(chunk)
    while held:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not held and not (held := source.read(chunk)):
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(held))
            held = frame.unused_data
        yield b"".join(parts)
        held = held or source.read(chunk)


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with the payload's digest and ``refers_to``.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id stands for itself (null), the others refer to it.
    Rows that share that smallest id all stand for themselves.
    """
    digest = F.to_binary(F.sha1(F.encode(F.coalesce("html", F.lit("")), "utf-8")), F.lit("hex"))
    keyed = pages.select("page_id", "url", "html", digest.alias("sha1"))
    long_enough = F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes
    originals = (
        keyed.where(long_enough)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("sha1", "original")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return keyed.join(originals.hint("shuffle_hash"), "sha1", "left").select(
        "page_id", "url", "html", "sha1", refers_to.alias("refers_to")
    )


def write_warc(
    pages: DataFrame, folder: str, sampled: int = 2000, sample_bytes: int = 8192, date: datetime | None = None
) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``; returns the files (path, records).

    Each task writes one file through the file system that ``folder`` names,
    under a name of its own. Only the files in the returned table count: those
    of lost or repeated tasks are not in it. The dictionary is built from the
    first ``sample_bytes`` bytes of about ``sampled`` records, chosen by a hash
    of page_id.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    every = max(1, pages.count() // sampled)
    sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id", "url", "html")
    blank = {"digest": "", "refers_to": None}
    rows = sample.withColumn("html", F.substring("html", 1, sample_bytes)).limit(2 * sampled).collect()
    dictionary = build_dictionary([record(row.asDict() | blank, stamp)[:sample_bytes] for row in rows])

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for at in range(batch.num_rows):
                    page = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                    yield record(page | {"digest": base64.b32encode(page["sha1"]).decode()}, stamp)

        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            count = write_archive(out, records(), dictionary)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return settled(with_originals(pages).mapInArrow(archive, "path string, records long"))


def read_warc(files: DataFrame) -> DataFrame:
    """One row per record of the archives in ``files`` (path): see ``ENTRY_COLUMNS``."""
    names = [column.split()[0] for column in ENTRY_COLUMNS.split(", ")]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, inner = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_stream(inner, compression=None) as source:
                    found = [entry(data) for data in read_archive(source)]
                if found:
                    yield pa.RecordBatch.from_pydict(
                        {
                            name: pa.array(values, pa.string() if name in ("payload_digest", "record_type") else pa.int64())
                            for name, values in zip(names, zip(*found, strict=True), strict=True)
                        }
                    )

    return files.select("path").mapInArrow(entries, ENTRY_COLUMNS)


def archived_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to new archives under ``folder`` and read every record back."""
    return read_warc(write_warc(pages, folder))
