"""Web archives (WARC 1.1) compressed with a dictionary of their own.

Each archive starts with a skippable Zstandard frame that holds a dictionary trained on
the archive's records; every record follows as a frame of its own, so one record can be
read without the others. Pages whose payload equals that of another page are written as
revisits, without the payload.

Tasks write archives straight to the shared work folder, through whatever file system it
is on, and report them in a manifest. Names are unique per attempt: an archive left by a
task that failed is in no manifest and never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import stored
from tidewater.session import run_location

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
LEAST_SAMPLES = 64
REVISIT_BYTES = 1_000
DICTIONARY_FRAME = 0x184D2A5D  # skippable frame that holds an archive's dictionary
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of ``refers_to``."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = " ".join((url or "").split())
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        **({"WARC-Target-URI": target} if target else {}),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to)} if revisit else {}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def compress_archive(records: list[bytes]) -> Iterator[bytes]:
    """Dictionary frame, then one frame per record. The dictionary is trained on records
    spread evenly over the archive, about ``SAMPLE_BYTES`` in all; few or large records are
    cut into pieces for that, as training needs many samples."""
    import zstandard

    samples = records[:: 1 + sum(map(len, records)) // SAMPLE_BYTES]
    total = sum(map(len, samples))
    if len(samples) < LEAST_SAMPLES:
        piece = max(16, total // LEAST_SAMPLES)
        samples = [record[at : at + piece] for record in samples for at in range(0, len(record), piece)]
    size = max(256, min(DICTIONARY_BYTES, total // 8))
    dictionary = zstandard.train_dictionary(size, samples, k=min(256, size // 16), d=8)
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
    yield from map(compressor.compress, records)


def read_archive(archive: bytes) -> Iterator[bytes]:
    """Records of an archive, one at a time."""
    import zstandard

    at, dictionary = 0, None
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", archive, 4)[0]
        dictionary = zstandard.ZstdCompressionDict(archive[8:at])
    view, decompressor = memoryview(archive), zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(archive):
        # growing pieces, as what follows a record is copied each time
        frame, parts, size = decompressor.decompressobj(), [], 4096
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(view[at : at + size]))
            at, size = min(at + size, len(archive)), 2 * size
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _file_system(location: str):
    from pyarrow import fs

    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``payload`` (binary) and ``refers_to`` as archives of
    about ``ARCHIVE_BYTES`` each; return their manifest (``archive``, ``records``)."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(records: list[bytes]) -> pa.RecordBatch:
        files, root = _file_system(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for frame in compress_archive(records):
                out.write(frame)
        return pa.RecordBatch.from_pydict({"archive": [name], "records": [len(records)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for row in zip(*(c for c in batch.columns)):
                records.append(build_record(*(v.as_py() for v in row), date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield write(records)
                    records, size = [], 0
        if records:
            yield write(records)

    rows = pages.select("page_id", "url", "payload", "refers_to")
    return stored(rows.mapInArrow(run, "archive string, records long"), "warc-manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives in a manifest: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) of the full payload,
    ``refers_to`` and ``payload`` (null for revisits). A response whose payload does not
    have its recorded digest fails the job."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with files.open_input_file(f"{root}/{name}") as f:
                archive = f.read()
            rows = []
            for record in read_archive(archive):
                fields, http, payload = parse_record(record)
                digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                revisit = fields["WARC-Type"] == "revisit"
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                rows.append({
                    "page_id": _page_id(fields["WARC-Record-ID"]),
                    "url": fields.get("WARC-Target-URI"),
                    "record_type": fields["WARC-Type"],
                    "payload_bytes": int(http["Content-Length"]),
                    "payload_digest": digest,
                    "refers_to": _page_id(fields.get("WARC-Refers-To")),
                    "payload": None if revisit else payload,
                })
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])
    spread = manifest.select("archive").repartition(2 * manifest.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(
        run,
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary",
    )


def archive_pages(pages: DataFrame) -> tuple[DataFrame, str]:
    """Write ``page_id``, ``url`` and ``html`` as archives; return manifest and folder.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the largest
    id is written in full and the others as revisits of it. A null page is an empty
    payload; a missing address is left out of its record; other columns are ignored. An
    empty table gives an empty manifest. Rows that repeat an id are written each.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"))
    # small payloads are never shared: their key is the page itself, which also spreads them
    key = F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha1("payload")).otherwise(
        F.coalesce(F.col("page_id").cast("string"), F.lit("-"))
    )
    keyed = rows.withColumn("key", key)
    kept = (
        keyed.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("key").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    )
    linked = keyed.join(kept.drop("n"), "key", "left").withColumn(
        "refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    )
    folder = run_location(pages.sparkSession, "warc")
    return write_archives(linked, folder), folder


def page_archive_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list their records."""
    manifest, folder = archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
