"""Web archives written deterministically from a table of pages, and read back.

Records are sorted by page id over all shards. Shard boundaries come from a
sample chosen by hash, so the same pages always give the same files, byte for
byte. Files roll over once they reach a compressed size, headers and digests are
made anew from the payload, and a page whose payload another page already
carries becomes a short revisit record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.storage import stored
from shopmetrics.session import job_dir

SHARD_BYTES = 16 << 20
FILE_BYTES = 256 << 20
SAMPLES_PER_SHARD = 20
COMPRESSION_LEVEL = 4
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = "name string, staged string, records bigint, bytes bigint"
RECORDS = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
           "url string, file string")


def _record_id(page_id: int | None, digest: str, copy: int = 0) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}:{copy}>"


def _page_of(record_id: str) -> int | None:
    number = record_id.split(":")[2]
    return int(number) if number else None


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = [f"WARC/1.1\r\nWARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items()),
             f"Content-Length: {len(block)}", "\r\n"]
    packer = zlib.compressobj(COMPRESSION_LEVEL, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def _page_record(page_id, url, html, sha1, refers_to, revisit: bool, copy: int) -> bytes:
    payload = (html or "").encode()
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    own = _record_id(page_id, digest, copy)
    headers = {
        "WARC-Record-ID": own, "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else own[1:-1],
        "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"}
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to, digest)}
    return _record("revisit" if revisit else "response", headers, block)


def _boundaries(pages: DataFrame, shards: int) -> list[float]:
    """Page ids that cut the table into ``shards`` ranges of about equal row counts."""
    sample = (pages.where("page_id is not null").select("page_id").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(shards * SAMPLES_PER_SHARD).collect())
    ids = sorted({float(row.page_id) for row in sample})
    return sorted({ids[len(ids) * i // shards] for i in range(1, shards)}) if ids else []


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one WARC record per row of ``pages`` (page_id, url, html); return the manifest.

    Null html is an empty payload. Of rows with equal payloads the one with the
    largest page id is a response and the others are revisits of it; of repeated
    rows one is the response. Rows without an id come last. Null urls are
    replaced by the record's own name, and characters that headers can't hold
    are percent-encoded. An empty table gives an empty manifest.

    Tasks write under names of their own below a staging folder. Files get their
    final names only when all are written, and readers go by the manifest, so a
    repeated task never leaves a half-written or doubled file in the archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(payload).alias("sha1"))
    light = stored(pages.select("page_id", "sha1", F.octet_length(F.coalesce("html", F.lit(""))).alias("bytes")),
                   "warc-digests")
    groups = (light.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("rows"))
              .where("rows > 1").drop("rows"))
    # Written first, so that its size decides whether the join broadcasts it.
    repeated = stored(light.join(groups, "sha1").select(
        F.col("page_id").alias("of_page"), F.col("sha1").alias("of_sha1"), "refers_to", F.lit(True).alias("repeated"))
        .distinct(), "warc-revisits")
    total = light.agg(F.sum("bytes")).first()[0] or 0
    cuts = _boundaries(light, int(total // shard_bytes) + 1)
    ranged = pages.join(repeated, F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("sha1") == F.col("of_sha1")), "left")
    if cuts:
        ranged = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="place", outputCol="shard",
                            handleInvalid="keep").transform(ranged.withColumn("place", F.col("page_id").cast("double")))
    else:
        ranged = ranged.withColumn("shard", F.lit(0.0))
    # Pages without an id fall in no range and get a shard of their own, the last.
    ordered = (ranged.select(F.coalesce(F.col("shard").cast("int"), F.lit(len(cuts) + 1)).alias("shard"), "page_id", "url", "html", "sha1", "refers_to",
                             F.coalesce("repeated", F.lit(False)).alias("repeated"))
               .repartitionById(len(cuts) + 2, F.col("shard"))
               .sortWithinPartitions("shard", F.col("page_id").asc_nulls_last(), "sha1", "url"))
    staging = f"{folder}/staging-{uuid.uuid4().hex}"

    def write(batches):
        filesystem, base = FileSystem.from_uri(staging)
        filesystem.create_dir(base)
        out = name = staged = before = None
        number = records = size = copy = 0
        for batch in batches:
            for shard, page_id, url, html, sha1, refers_to, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"pages-{shard:06d}-{number:04d}.warc.gz"
                    staged = f"{uuid.uuid4().hex}-{name}"
                    out, records = filesystem.open_output_stream(f"{base}/{staged}", compression=None), 0
                    size = out.write(_record("warcinfo", {
                        "WARC-Record-ID": f"<urn:file:{name}>", "WARC-Date": CAPTURED, "WARC-Filename": name,
                        "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                copy = copy + 1 if before == (page_id, sha1) else 0
                before = page_id, sha1
                revisit = repeated and (copy > 0 or page_id != refers_to)
                size += out.write(_page_record(page_id, url, html, sha1, refers_to, revisit, copy))
                records += 1
                if size >= file_bytes:
                    out.close()
                    yield _row(FILES, name, staged, records, size)
                    out, number = None, number + 1
        if out is not None:
            out.close()
            yield _row(FILES, name, staged, records, size)

    def publish(batches):
        filesystem, base = FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                source, target = f"{base}/{staging.rsplit('/', 1)[1]}/{file['staged']}", f"{base}/{file['name']}"
                if filesystem.get_file_info(source).is_file:  # else a lost task has moved it already
                    filesystem.move(source, target)
            yield batch

    staged_files = stored(ordered.mapInArrow(write, FILES), "warc-staged")
    staged_files.mapInArrow(publish, FILES).drop("staged").write.parquet(f"{folder}/manifest")
    return staged_files.sparkSession.read.schema("name string, records bigint, bytes bigint").parquet(f"{folder}/manifest")


def _row(schema: str, *values) -> pa.RecordBatch:
    names = [part.split()[0] for part in schema.split(", ")]
    return pa.RecordBatch.from_pylist([dict(zip(names, values))])


def _members(source, chunk: int = 1 << 20):
    """The gzip members of a stream, each decompressed whole."""
    data = source.read(chunk)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else source.read(chunk)
            if not data and not unpacker.eof:
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)
        data = data or source.read(chunk)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The page records of all files in a manifest, their payload digests checked."""

    def read(batches):
        filesystem, base = FileSystem.from_uri(folder)
        fields = [part.split()[0] for part in RECORDS.split(", ")]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found = []
                with filesystem.open_input_stream(f"{base}/{name}", compression=None) as source:
                    for record in _members(source):
                        head, _, block = record.partition(b"\r\n\r\n")
                        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                        kind = headers["WARC-Type"]
                        if kind == "warcinfo":
                            continue
                        http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"damaged payload of {headers['WARC-Record-ID']} in {name}")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        refers = _page_of(headers["WARC-Refers-To"]) if kind == "revisit" else None
                        found.append((_page_of(headers["WARC-Record-ID"]), length, digest, kind, refers,
                                      headers["WARC-Target-URI"], name))
                if found:
                    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], fields)

    files = max(1, manifest.count())
    return manifest.select("name").repartition(files).mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table and return what the archives hold."""
    folder = job_dir(spark, "warc", run_unique=True)
    return read_archives(write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder), folder)
