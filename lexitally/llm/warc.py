"""Web pages written as sharded WARC archives, and read back.

Records are sorted by page id into ranges; each range is written by one task as a series of
gzip files that roll over at a compressed size. Headers and digests are made anew from the
payload, so equal input gives equal files. A payload seen before is written as a revisit
record that names the page holding it. Tasks write under temporary names; files get their
final names only after all tasks have reported them, and a manifest table lists them.

Files are opened with ``pyarrow.fs``, so the folder may be a shared path or an HDFS, S3 or
GCS address.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.staging import with_smallest

#: Payloads under this size are stored each time: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 1000
ROLL_BYTES = 256 << 20

_MANIFEST = "file string, temporary string, records long, bytes long, first_page long, last_page long"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def record_bytes(page_id, url, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url is not None else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>" if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _shard_writer(folder: str, roll_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _folder(folder)
        shard = TaskContext.get().partitionId()
        stream, entry, number = None, None, 0

        def closed():
            stream.close()
            return pa.RecordBatch.from_pylist([entry], schema=manifest)

        manifest = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _MANIFEST.split(", ")])
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, html, size, digest, refers_to = (column[row].as_py() for column in batch.columns)
                if stream is None:
                    temporary = f"_temporary/{uuid.uuid4().hex}"
                    stream = store.open_output_stream(f"{root}/{temporary}", compression=None)
                    entry = dict(file=f"shard-{shard:06d}-{number:06d}.warc.gz", temporary=temporary, records=0, bytes=0, first_page=page_id)
                record = record_bytes(page_id, url, (html or "").encode(), size, digest, refers_to, date)
                member = gzip.compress(record, compresslevel=6, mtime=0)
                stream.write(member)
                entry |= {"records": entry["records"] + 1, "bytes": entry["bytes"] + len(member), "last_page": page_id}
                if entry["bytes"] >= roll_bytes:
                    yield closed()
                    stream, number = None, number + 1
        if stream is not None:
            yield closed()

    return write


def _promote(folder: str):
    def promote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _folder(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                source = f"{root}/{entry['temporary']}"
                # A task that runs again finds the file moved already.
                if store.get_file_info(source).type != fs.FileType.NotFound:
                    store.move(source, f"{root}/{entry['file']}")
            yield batch

    return promote


def _ordered_records(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """The pages in ranges of their ids, each with the page it refers to, if any."""
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumns({"size": F.octet_length("html").cast("long"), "digest": F.sha1(F.col("html").cast("binary"))})
    # Revisits are found by ids and digests alone and meet their pages in the order they are written in,
    # so that the pages themselves are shuffled only once.
    shared = rows.where((F.col("size") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
    placed = with_smallest(shared.select("page_id", "digest", (-F.col("page_id")).alias("order")), ["digest"], "order")
    revisits = placed.where("smallest <> order").select("page_id", "digest", (-F.col("smallest")).alias("refers_to"))
    both = rows.withColumn("is_page", F.lit(True)).unionByName(revisits.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    refers_to = F.max("refers_to").over(Window.partitionBy("page_id", "digest"))
    records = both.repartitionByRange("page_id", "digest").withColumn("refers_to", refers_to).where("is_page")
    return records.sortWithinPartitions("page_id", "digest", "url").select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "size", "digest", "refers_to"
    )


def write_warc(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    roll_bytes: int = ROLL_BYTES, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page into ``folder``, which must be new, and return the manifest.

    The payload is the page in UTF-8; a null page has an empty one. Of pages with equal
    payloads of at least 1000 bytes, the one with the largest id is stored and the others
    refer to it; a page without an id is stored itself, and so are repeated rows of the page
    that is stored. ``date`` is put into every record. Other columns are ignored; an empty
    table gives an empty manifest.
    """
    spark = pages.sparkSession
    store, root = _folder(folder)
    store.create_dir(f"{root}/_temporary", recursive=True)
    ordered = _ordered_records(pages, id_col, url_col, html_col)
    ordered.mapInArrow(_shard_writer(folder, roll_bytes, date), _MANIFEST).write.parquet(f"{folder}/_written")
    written = spark.read.schema(_MANIFEST).parquet(f"{folder}/_written")
    written.mapInArrow(_promote(folder), _MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def parse_record(record: bytes) -> dict:
    """Fields of one record, in the columns that ``read_warc`` returns."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page_of = lambda name: int(fields[name].split(":")[2]) if name in fields and fields[name].split(":")[2] else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page_of("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page_of("WARC-Refers-To"),
        "payload_bytes": int(http.rsplit(b": ", 1)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def _members(stream) -> Iterator[bytes]:
    """The gzip members of a file, one at a time."""
    member, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(member.decompress(data))
            data = member.unused_data
            if member.eof:
                yield b"".join(parts)
                member, parts = zlib.decompressobj(31), []


def _shard_reader(folder: str, with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        schema = pa.schema(list(zip(names, kinds)))
        store, root = _folder(folder)
        for batch in batches:
            for file in batch.column("file"):
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{file.as_py()}", compression=None) as stream:
                    for record in _members(stream):
                        rows.append(parse_record(record))
                        if not with_payload:
                            rows[-1]["payload"] = None
                        held += len(rows[-1]["payload"] or b"") + 200
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return read


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the files in the folder's manifest, one row each.

    Sizes and digests of stored payloads are computed from what is read; a revisit record
    has no payload and gives those it was written with.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    files = files.repartition(spark.sparkContext.defaultParallelism)
    return files.mapInArrow(_shard_reader(folder, with_payload), _RECORDS)
