"""WARC archives of web pages: a deterministic sharded writer and a reader.

Pages are sorted by key into shards whose bounds follow from the keys alone,
so equal input gives equal files.  A shard rolls to its next file once the
compressed size is reached.  Equal payloads are stored once; the other records
are revisits that refer to it.

Tasks write under temporary names and list their files in a table, which Spark
commits for one attempt of each task only.  The files named there are then
renamed, and the table becomes the manifest that readers go by.  Files of lost
attempts are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST_SHARED = 1000   # bytes from which equal payloads are stored once
SHARD_BYTES = 32 << 20   # payload bytes of a shard, about
ROLL_BYTES = 4 << 20     # compressed bytes from which a shard starts a new file, a part of what it holds
_SAMPLE = 100            # keys looked at for each shard bound
_MANIFEST = "shard int, part int, temporary string, file string, records long, bytes long, sha256 string"


def _shard_bounds(keys: DataFrame, n_rows: int, shards: int) -> list[float]:
    """Keys between shards, from a sample chosen by the keys' hashes."""
    if shards < 2:
        return []
    every = max(1, n_rows // (shards * _SAMPLE))
    sample = [r[0] for r in keys.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0)
              .select(F.col("key").cast("double")).dropna().distinct().orderBy("key").collect()]
    return sorted({sample[len(sample) * k // shards] for k in range(1, shards)}) if sample else []


def _record(kind: str, key: int | None, url: str | None, date: str, digest: str, size: int,
            payload: bytes, source: int | None) -> bytes:
    """One WARC record with new headers, as a gzip member of its own."""
    name = lambda k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(k))}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    # A header is one line: white space and controls in the address are escaped.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "urn:none")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name(key)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
             f"X-Payload-Length: {size}"]
    if key is not None:
        lines.append(f"X-Page-Key: {key}")
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {name(source)}"]
        if source is not None:
            lines.append(f"X-Refers-To-Key: {source}")
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Shards:
    """Writes records in order, and lists the files they went to."""

    def __init__(self, folder: str, roll_bytes: int):
        self.fs, self.folder = fs.FileSystem.from_uri(folder)
        self.roll, self.files, self.out = roll_bytes, [], None

    def write(self, shard: int, record: bytes) -> None:
        if self.out and (self.files[-1]["shard"] != shard or self.files[-1]["bytes"] >= self.roll):
            self.close()
        if not self.out:
            part = self.files[-1]["part"] + 1 if self.files and self.files[-1]["shard"] == shard else 0
            name = f"pages-{shard:06d}-{part:04d}.warc.gz"
            self.files.append({"shard": shard, "part": part, "temporary": f".{name}.{uuid.uuid4().hex}",
                               "file": name, "records": 0, "bytes": 0, "sha256": ""})
            self.out = self.fs.open_output_stream(f"{self.folder}/{self.files[-1]['temporary']}", compression=None)
            self.hash = hashlib.sha256()
        self.out.write(record)
        self.hash.update(record)
        self.files[-1]["records"] += 1
        self.files[-1]["bytes"] += len(record)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.files[-1]["sha256"], self.out = self.hash.hexdigest(), None


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
               shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new ``folder``; return its manifest.

    ``folder`` is in storage that all executors share.  Of equal payloads of
    ``SMALLEST_SHARED`` bytes or more, the record with the largest key holds the
    payload.  A null page is an empty payload.  Rows with equal keys each get a
    record, and the first of them holds a payload that they share; rows without
    a key come first.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("key"), F.col("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    n_rows, total = rows.agg(F.count(F.lit(1)), F.sum("size")).first()
    shards = max(1, -(-(total or 0) // shard_bytes))
    # Payloads move once: the keys of equal payloads travel beside them as rows.
    equal = rows.where(F.col("size") >= SMALLEST_SHARED).select("digest", "key")
    shared = (equal.groupBy("digest").agg(F.max("key").alias("source"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    notes = equal.distinct().join(shared, "digest").select(
        "key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("payload"),
        "digest", F.lit(0).cast("long").alias("size"), "source", F.lit(0).alias("kind"))
    both = notes.unionByName(rows.withColumn("source", F.lit(None).cast("long")).withColumn("kind", F.lit(1)))
    splits = [-float("inf"), *_shard_bounds(rows.select("key"), n_rows, shards), float("inf")]
    if len(splits) > 2:
        found = Bucketizer(splits=splits, inputCol="_key", outputCol="_shard").transform(
            both.withColumn("_key", F.coalesce(F.col("key").cast("double"), F.lit(-1.7e308))))
        both = found.withColumn("shard", F.col("_shard").cast("int")).drop("_key", "_shard")
    else:
        both = both.withColumn("shard", F.lit(0))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, sources = _Shards(folder, roll_bytes), None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if at != (row["shard"], row["key"]):
                    at, sources = (row["shard"], row["key"]), {}
                key, digest = row["key"], row["digest"]
                if row["kind"] == 0:
                    sources[digest] = [row["source"], row["source"] == key]
                    continue
                source, first = sources.get(digest, (None, True))
                if digest in sources:
                    sources[digest][1] = False
                kind = "response" if first else "revisit"
                out.write(row["shard"], _record(kind, key, row["url"], date, digest, row["size"],
                                                row["payload"].encode() if first else b"", source))
        out.close()
        if out.files:
            yield pa.RecordBatch.from_pylist(out.files, pa.schema([
                ("shard", pa.int32()), ("part", pa.int32()), ("temporary", pa.string()), ("file", pa.string()),
                ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                # A repeated attempt finds the file renamed already.
                if store.get_file_info(f"{root}/{row['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{row['temporary']}", f"{root}/{row['file']}")
            yield batch

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    (both.repartitionById(max(1, len(splits) - 1), F.col("shard")).sortWithinPartitions("shard", "key", "kind", "digest")
     .mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/_written"))
    (spark.read.schema(_MANIFEST).parquet(f"{folder}/_written")
     .mapInArrow(rename, _MANIFEST).drop("temporary").write.parquet(f"{folder}/_manifest"))
    return spark.read.parquet(f"{folder}/_manifest")


def _members(stream) -> Iterator[bytes]:
    """Records of an archive, each a gzip member."""
    unpack, parts, data = zlib.decompressobj(31), [], b""
    while data or (data := stream.read(1 << 16)):
        parts.append(unpack.decompress(data))
        data = unpack.unused_data if unpack.eof else b""
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all files in the manifest, one record in memory at a time.

    Payload size and digest are taken from the payload of a response, and from
    the headers of a revisit.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]

    def parse(record: bytes) -> tuple:
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        number = lambda name: int(fields[name]) if name in fields else None
        response = fields["WARC-Type"] == "response"
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        return (number("X-Page-Key"), len(payload) if response else number("X-Payload-Length"),
                hashlib.sha1(payload).hexdigest() if response else digest,
                fields["WARC-Type"], number("X-Refers-To-Key"), fields["WARC-Target-URI"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        kinds = pa.schema([(n, pa.string() if n in ("payload_digest", "record_type", "url") else pa.int64())
                           for n in names])
        rows: list[tuple] = []
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    for record in _members(stream):
                        rows.append(parse(record))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], kinds)
                            rows = []
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], kinds)

    manifest = spark.read.parquet(f"{folder}/_manifest").select("file")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")
