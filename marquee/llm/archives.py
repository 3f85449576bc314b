"""Web archives (WARC) of pages and their merged capture index.

Pages become WARC records in archive files on shared storage; a payload that was
stored before becomes a revisit of its first record.  Each record is a gzip
member of its own, so the index is enough to fetch one.  Reading a file back
gives its captures sorted by URL key and time: a run.  Runs are dealt out by key
range, and each range merges its parts of all runs with a loser tree, so the
ranges together are one globally ordered index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import fresh_dir

BREAK = "\r\n"
#: Compressed bytes from which an archive file is full; bounds what a task holds when it writes or reads one.
ARCHIVE_BYTES = 16 << 20
CAPTURED = "2024-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("url_key string, captured string, page_id long, payload_bytes long, payload_digest string, record_type string, "
         "refers_to long, archive string, position long, length long")
_END = gzip.compress(b"", mtime=0)
_STEP = 1 << 14


def url_key(url: str) -> str:
    """Sortable form of a URL: the host's parts from the top down, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # not a URL: sorted as it is
        return url.strip().lower()
    return ",".join(reversed(host.removeprefix("www.").split("."))) + port + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _record(page_id: int | None, url: str, sha1: str, size: int, refers_to: int | None, html: str | None, captured: str) -> bytes:
    """One WARC record; a revisit has the page's HTTP header but no payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    block = BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {size}", "", ""]).encode() + (html or "").encode()
    revisit = [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"] if refers_to is not None else []
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {captured}",
            f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}", *revisit,
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return BREAK.join(head).encode() + block + 2 * BREAK.encode()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, captured: str = CAPTURED) -> None:
    """Write (page_id, url, html) rows as WARC records in new files below ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest page_id holds the payload and the others refer to it.  Each file is
    a sequence of gzip members, one for each record and an empty one at the end.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "%20").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    first = (rows.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = rows.join(first, "sha1", "left").select("page_id", "url", "sha1", "size", refers_to.alias("refers_to"), F.when(refers_to.isNull(), F.col("html")).alias("html"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = bytearray()
        for batch in batches:
            for row in zip(*batch.columns):
                archive += gzip.compress(_record(*(v.as_py() for v in row), captured), 6, mtime=0)
                if len(archive) >= ARCHIVE_BYTES:
                    yield pa.record_batch([pa.array([bytes(archive)], pa.binary())], ["archive"])
                    archive.clear()
        if archive:
            yield pa.record_batch([pa.array([bytes(archive)], pa.binary())], ["archive"])

    # the text writer stores a row's bytes as they are, then its separator: here the empty member
    (rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1)
     .option("encoding", "ISO-8859-1").option("lineSep", _END.decode("latin-1")).text(path))


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and content block of an unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split(BREAK)[1:])
    return fields, rest[: int(fields["Content-Length"])]


def records(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Position, packed length and unpacked bytes of each record, one at a time."""
    view, at = memoryview(archive), 0
    while at < len(view):
        unpack, parts, end = zlib.decompressobj(wbits=31), [], at
        while not unpack.eof:
            if end >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(unpack.decompress(view[end : end + _STEP]))
            end = min(end + _STEP, len(view))
        end -= len(unpack.unused_data)
        if data := b"".join(parts):
            yield at, end - at, data
        at = end


def _capture(archive: str, position: int, length: int, data: bytes) -> tuple:
    fields, block = parse_record(data)
    head, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(v) if (v := fields.get(name, "")[len("<urn:page:") : -1]) else None
    if fields["WARC-Type"] == "revisit":
        size, digest = int(head.rpartition(b"Content-Length: ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], number("WARC-Record-ID"), size, digest,
            fields["WARC-Type"], number("WARC-Refers-To"), archive, position, length)


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[7], capture[8]


def merge_runs(runs: list[list[tuple]], key=_order) -> Iterator[tuple]:
    """Merge sorted lists with a loser tree: one comparison a level for each item."""
    k = len(runs)
    heads = [iter(r) for r in runs]
    ended = (1,)
    take = lambda i: (0, key(item), i, item) if (item := next(heads[i], None)) is not None else ended
    front = [take(i) for i in range(k)]
    losers = [-1] * k  # inner nodes 1 to k-1 keep the loser of their match; runs are the leaves k to 2k-1

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if front[a][:3] <= front[b][:3] else (b, a)
        return winner

    winner = play(1) if k else 0
    while k and front[winner] is not ended:
        yield front[winner][3]
        front[winner] = take(winner)
        node = (winner + k) // 2
        while node:
            if front[losers[node]][:3] < front[winner][:3]:
                winner, losers[node] = losers[node], winner
            node //= 2


def ascending_runs(captures: Iterator[tuple], key=_order) -> list[list[tuple]]:
    """Cut a sequence wherever it falls, so that every part is sorted."""
    runs, last = [], None
    for capture in captures:
        at = key(capture)
        if last is None or at < last:
            runs.append([])
        runs[-1].append(capture)
        last = at
    return runs


def _table(captures: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*captures) if captures else [()] * len(kinds), kinds)], schema=kinds)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives below ``path``, in order of URL key, time and page_id."""
    kinds = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in INDEX.split(", "))])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, archive in zip(batch.column("path"), batch.column("content")):
                name = name.as_py().rpartition("/")[2]
                yield _table(sorted((_capture(name, *r) for r in records(archive.as_py())), key=_order), kinds)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a shuffle hands over a file's captures in the order they had, so there are about as many runs as files
        captures = (c for batch in batches for c in zip(*(column.to_pylist() for column in batch.columns)))
        yield _table(list(merge_runs(ascending_runs(captures))), kinds)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    dealt = files.mapInArrow(runs, INDEX).repartitionByRange("url_key", "captured", "page_id", "archive", "position")
    return dealt.mapInArrow(merge, INDEX)


def fetch_records(captures: DataFrame, path: str) -> DataFrame:
    """(archive, position, record) of the given index rows, read from the archives below ``path``.

    Only the members that the index names are unpacked.  A revisit's payload is
    in the record it refers to.  Rows that repeat a place give one record.
    """
    places = captures.groupBy("archive").agg(F.collect_set(F.struct("position", "length")).alias("places"))
    files = captures.sparkSession.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, wanted in zip(batch.column("archive"), batch.column("content"), batch.column("places")):
                data = content.as_buffer()
                for place in wanted.as_py():
                    record = gzip.decompress(data[place["position"] : place["position"] + place["length"]])
                    yield pa.record_batch([pa.array([name.as_py()]), pa.array([place["position"]]), pa.array([record], pa.binary())], ["archive", "position", "record"])

    return files.join(places, "archive").select("archive", "content", "places").mapInArrow(unpack, "archive string, position long, record binary")


def archive_and_index(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages to new archives on shared storage and return their merged index.

    One row per page.  A null html counts as an empty payload.  Rows that repeat
    the smallest page_id of a payload are all responses; pages without a
    page_id refer to the smallest one there is, else they are responses.
    """
    path = fresh_dir(pages.sparkSession, "corpus", "archives")
    write_archives(pages, path, least_bytes)
    return read_index(pages.sparkSession, path)


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Capture index of all pages, by way of WARC files."""
    return archive_and_index(spark.read.parquet(f"{folder}/pages.parquet"))
