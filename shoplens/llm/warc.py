"""Writing pages as web archives (WARC 1.1) and reading them back.

Records are range-sorted into shards whose bounds depend only on the ids, so
the same pages always give the same files.  A task writes under temporary names
and reports its files in a manifest; only files of the committed manifest get
their final names, so a lost or repeated task leaves no half-written archive.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.work import saved
from shoplens.sources.readers import new_run_dir

#: Records of smaller payloads are never replaced by a reference.
LEAST_SHARED_BYTES = 100
ROLL_BYTES = 1 << 30
_SAMPLES_A_SHARD = 200
_READ_BYTES = 1 << 20

MANIFEST = "file string, written_as string, records long, bytes long, sha256 string"
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long,"
    " payload binary"
)


def shard_bounds(page_ids: DataFrame, shards: int) -> np.ndarray:
    """Ids that cut the pages into shards of about equal size.

    They are quantiles of the ids that a hash selects, a few hundred a shard, so
    they don't depend on how the table is split.
    """
    total = page_ids.count()
    every = max(1, total // (shards * _SAMPLES_A_SHARD))
    chosen = page_ids.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).dropna().distinct().orderBy("page_id")
    ids = chosen.toPandas()["page_id"].to_numpy(np.int64)
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def _record_id(page_id: int | None, digest: str, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{copy}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, copy: int, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit of another page's."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http += b"Content-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    target = "".join(c if 32 < ord(c) < 127 else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id, digest, copy)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", target or f"urn:page:{page_id}"),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [
            ("WARC-Refers-To", _record_id(refers_to, digest, 0)),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("X-Refers-To-Page", str(refers_to)),
        ]
    # The archive's own fields give back the ids, and the URL as it was.
    if page_id is not None:
        fields.append(("X-Page-ID", str(page_id)))
    if url is not None:
        fields.append(("X-Page-URL", url.encode().hex()))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class _Archive:
    """One file under its temporary name."""

    def __init__(self, files: pyarrow.fs.FileSystem, folder: str, name: str):
        self.name, self.written_as = name, f".{name}.{uuid.uuid4().hex}.tmp"
        self.stream = files.open_output_stream(f"{folder}/{self.written_as}", compression=None)
        self.records = self.bytes = 0
        self.digest = hashlib.sha256()

    def add(self, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # each record is a gzip member
        data = packer.compress(data) + packer.flush()
        self.stream.write(data)
        self.digest.update(data)
        self.records += 1
        self.bytes += len(data)

    def close(self) -> tuple:
        self.stream.close()
        return self.name, self.written_as, self.records, self.bytes, self.digest.hexdigest()


def write(pages: DataFrame, folder: str, shards: int, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write a record per page into ``folder`` and return the manifest.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Of equal payloads of at least 100 bytes, the first row with the
    smallest ``page_id`` is a response, and the others, repeated rows included,
    refer to it.  A null page has an empty payload, a null id sorts first, and
    an empty table gives no files.  Files roll at ``roll_bytes``.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
    shared = saved(shared.where("copies > 1 and first_page is not null").drop("copies"), "warc-shared")

    bounds = shard_bounds(pages.select("page_id"), shards)

    @F.pandas_udf("int")
    def shard(ids):
        return pd.Series(np.searchsorted(bounds, ids.fillna(np.iinfo(np.int64).min), "right"), dtype="int32")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        current, at, part, last, copy, done = None, None, 0, None, 0, []
        for batch in batches:
            for page_id, url, payload, digest, first_page, number in zip(*(c for c in batch), strict=True):
                page_id, digest, first_page, number = (x.as_py() for x in (page_id, digest, first_page, number))
                if current and (number != at or current.bytes >= roll_bytes):
                    done.append(current.close())
                    current, part = None, part + 1 if number == at else 0
                if not current:
                    current = _Archive(files, root, f"pages-{number:06d}-{part:04d}.warc.gz")
                at = number
                copy = copy + 1 if (page_id, digest) == last else 0
                last = page_id, digest
                refers_to = None if first_page is None or (page_id == first_page and not copy) else first_page
                current.add(record(page_id, url.as_py(), payload.as_py(), digest, copy, refers_to))
        if current:
            done.append(current.close())
        names = [f.split()[0] for f in MANIFEST.split(", ")]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(names, row, strict=True)) for row in done],
            pa.schema(zip(names, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)),
        )

    ordered = pages.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "first_page")
    ordered = ordered.withColumn("shard", shard("page_id")).repartition(shards, "shard")
    ordered = ordered.sortWithinPartitions("shard", "page_id", "digest", "url")
    manifest = saved(ordered.mapInArrow(archive, MANIFEST), "warc-manifest")
    _commit(manifest, folder)
    return manifest


def _commit(manifest: DataFrame, folder: str) -> None:
    """Give the manifest's files their final names; safe to repeat."""

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                temporary, final = f"{root}/{row['written_as']}", f"{root}/{row['file']}"
                if files.get_file_info(final).type == pyarrow.fs.FileType.NotFound:
                    files.move(temporary, final)
            yield batch.select(["file"])

    manifest.mapInArrow(rename, "file string").count()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one gzip member after the other."""
    data = b""
    while data or (data := stream.read(_READ_BYTES)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data and not (data := stream.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
        yield b"".join(parts)


def parse(data: bytes) -> dict:
    """A record's page, type and payload; raises if a digest doesn't match."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload {fields['WARC-Record-ID']}")
    number = {name: int(value) for name, value in fields.items() if name.startswith("X-") and name != "X-Page-URL"}
    return {
        "page_id": number.get("X-Page-ID"),
        "url": bytes.fromhex(fields["X-Page-URL"]).decode() if "X-Page-URL" in fields else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number.get("X-Refers-To-Page"),
        "payload": None if revisit else payload,
    }


def read(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of a manifest's archives; a revisit's ``payload`` is null."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in RECORDS.split(", ")])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            rows, size = [], 0
            with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for data in _members(stream):
                    rows.append(parse(data))
                    size += len(data)
                    if size >= 8 * _READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.repartition(manifest.sparkSession.sparkContext.defaultParallelism).mapInArrow(records, RECORDS)


def archived(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write the pages to new archives in the shared folder and read them back."""
    folder = new_run_dir(spark, "warc")
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read(write(pages, folder, shards), folder)
