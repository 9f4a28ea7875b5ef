"""WARC archives of web pages with a two-level capture index.

Archives are WARC 1.1 files whose records are gzip members of their own, so that one record can
be read without the others. Spark writes and reads the files, so they work in any store Spark can
reach and a lost task is simply run again.

The index sorts captures by reversed-host URL key, packs them into compressed blocks and keeps
a sparse directory with the first key of each block. A look-up searches the directory, then
one block, and gives the byte range to read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.storage import stored
from reelflow.llm.url_filter import host_and_path

#: Payloads shorter than this are always stored, however often they occur.
MIN_SHARED_BYTES = 100
#: Captures of an index block, at least; larger archives get larger blocks, so that the
#: directory never has more than ``MAX_DIRECTORY`` entries.
BLOCK_CAPTURES = 3_000
MAX_DIRECTORY = 100_000
#: Payload bytes of an archive file, on average. A task holds whole files.
ARCHIVE_BYTES = 16 << 20
_END = "\r\n"
_GAP = b"\r\n\r\n"
#: An empty gzip member. Spark's text writer needs something between records, and this adds nothing to them.
_BETWEEN = gzip.compress(b"", mtime=0)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, digest: str, original: int | None, payload: bytes, date: str) -> bytes:
    kind = "response" if original is None else "revisit"
    http = f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: {len(payload)}{_END}{_END}".encode()
    block = http + (payload if original is None else b"")
    uri = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri or None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
        "WARC-Profile": None if original is None else _PROFILE,
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}{_END}" for name, value in fields.items() if value is not None)
    return f"WARC/1.1{_END}{header}{_END}".encode() + block + _GAP


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record for every row of ``pages`` (``page_id, url, html``).

    Of equal payloads of at least ``MIN_SHARED_BYTES`` bytes the one of the smallest
    ``page_id`` is stored, and the others are revisit records that refer to it. Null html is
    an empty payload.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    shared = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest")
    shared = shared.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    known = pages.join(stored(shared, "shared-payloads"), "digest", "left")
    original = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    average = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                rows = zip(*(column.to_pylist() for column in batch.slice(low, 256).columns))
                records = [gzip.compress(_record(*row, date), 3, mtime=0) for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = known.select("page_id", "url", "digest", original.alias("original"), "html").mapInArrow(build, "record binary")
    writer = records.select(F.col("record").cast("string")).write.option("encoding", "ISO-8859-1")
    writer = writer.option("lineSep", _BETWEEN.decode("latin-1"))
    writer.option("maxRecordsPerFile", int(ARCHIVE_BYTES / (average + 1_000)) + 1).text(path)


def _members(archive: memoryview, step: int = 1 << 14) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and unpacked content of each gzip member that isn't empty."""
    start = 0
    while start < len(archive):
        member, content, end = zlib.decompressobj(31), [], start
        while not member.eof:
            if end >= len(archive):
                raise ValueError("the archive ends within a record")
            content.append(member.decompress(archive[end : end + step]))
            end = min(end + step, len(archive))
        end -= len(member.unused_data)
        if any(content):
            yield start, end - start, b"".join(content)
        start = end


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's named fields and its block, which is as long as ``Content-Length`` says."""
    header, gap, rest = record.partition(_GAP)
    version, *lines = header.decode().split(_END)
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or not gap or rest[size:] != _GAP:
        raise ValueError("not a WARC record")
    return fields, rest[:size]


def _page_id(fields: dict[str, str], name: str) -> int | None:
    found = re.search(r"-?\d+", fields.get(name, ""))
    return int(found[0]) if found else None


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_name").alias("file"), "content")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def list_captures(spark: SparkSession, path: str) -> DataFrame:
    """``url, page_id, file, offset, length`` of every record, found by reading the archives from
    their first record to their last."""
    schema = pa.schema({"url": pa.string(), "page_id": pa.int64(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                rows = []
                for offset, length, record in _members(memoryview(content.as_buffer())):
                    fields = _parse(record)[0]
                    rows.append((fields.get("WARC-Target-URI"), _page_id(fields, "WARC-Record-ID"), file.as_py(), offset, length))
                yield _batch(rows, schema)

    return _archives(spark, path).mapInArrow(scan, "url string, page_id long, file string, offset long, length long")


def read_archives(spark: SparkSession, path: str, places: DataFrame, payloads: bool = True) -> DataFrame:
    """``file, offset, length, page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload`` of the record at each of ``places`` (``file, offset, length``).

    Only those byte ranges are unpacked. ``payload`` is null for a revisit, and for all without
    ``payloads``; the digest of a stored payload is computed from what was read.
    """
    schema = pa.schema({
        "file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "page_id": pa.int64(), "url": pa.string(),
        "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
        "payload": pa.string(),
    })

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content, ranges in zip(*batch.columns):
                archive, ranges = memoryview(content.as_buffer()), ranges.as_py()
                for low in range(0, len(ranges), 256):
                    rows = []
                    for place in ranges[low : low + 256]:
                        offset, length = place["offset"], place["length"]
                        fields, block = _parse(gzip.decompress(archive[offset : offset + length]))
                        payload = block.partition(_GAP)[2] if fields["WARC-Type"] == "response" else None
                        size = int(fields["Payload-Length"]) if payload is None else len(payload)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        rows.append((
                            file.as_py(), offset, length, _page_id(fields, "WARC-Record-ID"), fields.get("WARC-Target-URI"),
                            fields["WARC-Type"], _page_id(fields, "WARC-Refers-To"), size,
                            digest if payload is None else hashlib.sha256(payload).hexdigest(), payload if payloads else None,
                        ))
                    yield _batch(rows, schema)

    wanted = places.groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("ranges"))
    return _archives(spark, path).join(wanted, "file").select("file", "content", "ranges").mapInArrow(
        read, "file string, offset long, length long, page_id long, url string, record_type string, refers_to long, "
              "payload_bytes long, payload_digest string, payload string")


def url_key(url: Column) -> Column:
    """A URL as ``com,example,www)/path?query``, so that a domain's captures sort together."""
    host = host_and_path(url)[0]
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.coalesce(rest, F.lit("")))


def _capture_key(url: Column, page_id: Column) -> Column:
    return F.concat(url_key(url), F.lit(" "), F.coalesce(F.lpad(page_id.cast("string"), 20, "0"), F.lit("")))


def build_index(captures: DataFrame) -> DataFrame:
    """``block, first_key, data``: the sorted captures (``url, page_id, file, offset, length``)
    in compressed blocks of lines ``key, file, offset, length`` parted by tabs."""
    per_block = max(BLOCK_CAPTURES, captures.count() // (MAX_DIRECTORY // 2) + 1)
    key = _capture_key(F.col("url"), F.col("page_id")).alias("key")
    lines = captures.select(key, F.concat_ws("\t", "file", "offset", "length").alias("place"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[str, str]] = []

        def block() -> pa.RecordBatch:
            rows, held[:] = held[:per_block], held[per_block:]
            data = zlib.compress("\n".join(map("\t".join, rows)).encode())
            return pa.RecordBatch.from_arrays([pa.array([rows[0][0]]), pa.array([data])], ["first_key", "data"])

        for batch in batches:
            held += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            while len(held) >= per_block:
                yield block()
        if held:
            yield block()

    packed = lines.repartitionByRange("key", "place").sortWithinPartitions("key", "place").mapInArrow(pack, "first_key string, data binary")
    return packed.select(F.monotonically_increasing_id().alias("block"), "first_key", "data")


def find_captures(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """``url, page_id, file, offset, length`` for each different row of ``wanted`` (``url,
    page_id``) that ``index``, a stored index, holds."""
    directory = index.select("first_key", "block").orderBy("first_key", "block").collect()
    firsts, blocks = [r.first_key for r in directory], [r.block for r in directory]

    @F.arrow_udf("array<long>")
    def blocks_of(keys: pa.Array) -> pa.Array:
        """The last block that begins before the key, and those that begin with it."""
        spans = ((bisect_left(firsts, k), bisect_right(firsts, k)) for k in keys.to_pylist())
        return pa.array([blocks[max(low - 1, 0) : high] for low, high in spans], pa.list_(pa.int64()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, keys in zip(batch.column(0), batch.column(1)):
                lines = zlib.decompress(data.as_py()).decode().split("\n")
                for key in keys.as_py():
                    at = bisect_left(lines, key["key"] + "\t")
                    while at < len(lines) and lines[at].startswith(key["key"] + "\t"):
                        file, offset, length = lines[at].split("\t")[-3:]
                        found.append((key["url"], key["page_id"], file, int(offset), int(length)))
                        at += 1
            columns = list(zip(*found)) or [()] * 5
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            names = ["url", "page_id", "file", "offset", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    keys = wanted.select("url", "page_id").distinct().withColumn("key", _capture_key(F.col("url"), F.col("page_id")))
    keys = keys.select(F.struct("url", "page_id", "key").alias("capture"), F.explode(blocks_of(F.col("key"))).alias("block"))
    per_block = keys.groupBy("block").agg(F.collect_list("capture").alias("captures"))
    searched = index.join(per_block, "block").select("data", "captures")
    return searched.mapInArrow(search, "url string, page_id long, file string, offset long, length long")


def read_range(spark: SparkSession, path: str, file: str, offset: int, length: int) -> bytes:
    """One record without its closing line ends, read from its place in an archive file."""
    name = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{file}")
    stream = name.getFileSystem(spark._jsc.hadoopConfiguration()).open(name)
    try:
        stream.seek(offset)
        return gzip.decompress(bytes(stream.readNBytes(length))).removesuffix(_GAP)
    finally:
        stream.close()


def archive(pages: DataFrame, path: str) -> DataFrame:
    """Writes ``pages`` to WARC files under ``path``, indexes them, and returns what the files
    hold of every row: the columns of ``read_archives`` without the payload.

    Every capture is looked up in the index, and its record is read from the place found there.
    Single captures are read with ``find_captures`` and ``read_range``.
    """
    spark = pages.sparkSession
    write_archives(pages, path)
    captures = stored(list_captures(spark, path), "captures")
    index = stored(build_index(captures), "capture-index")
    places = find_captures(index, captures).select("file", "offset", "length")
    return read_archives(spark, path, places, payloads=False).drop("payload")
