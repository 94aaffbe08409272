"""WARC archives compressed record by record with a shared Zstandard dictionary.

A file begins with a skippable frame that holds the dictionary. Each record
follows as a frame of its own, so a reader can start at any record. Payloads that
repeat are stored once; the other records are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.session import new_run_dir

DICTIONARY_MAGIC = 0x184D2A5D
CHUNK = 1 << 20
#: A new file is begun once one has this size.
FILE_BYTES = 1 << 30
_DATE = "2000-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, html_col: str = "html", samples: int = 400, sample_chars: int = 16_384, size: int = 65_536) -> bytes:
    """A Zstandard dictionary from the records of at most ``samples`` payloads, chosen by hash.

    Only the samples are cut to ``sample_chars``, never the archived records.
    Empty if there is too little to learn from.
    """
    count = max(pages.count(), 1)
    drawn = F.pmod(F.xxhash64(html_col), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 2 * samples / count))
    texts = [r[0].encode("utf-8", "surrogatepass") for r in pages.where(F.length(html_col) > 0).where(drawn).select(F.left(html_col, F.lit(sample_chars))).limit(samples).collect()]
    records = [_record(k, "https://www.example.org/", t, payload_digest(t), None) for k, t in enumerate(texts)]
    if len(records) < 16:
        return b""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:  # the samples are too much alike or too short
        return b""


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: the page as an HTTP response, or its headers alone for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # Line ends and blanks have no place in a header.
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {_DATE}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_name(refers_to)}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "surrogatepass")
    return head + block + b"\r\n\r\n"


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme of its store, as workers need it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString()


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Archive every page and return the files: ``path``, ``records``, ``bytes``.

    Of records with equal payloads of at least ``min_revisit_bytes``, those with
    the largest id are stored as responses and the others as revisits. A null
    page is an empty payload; a null id counts as the smallest. Repeated rows are
    archived again.

    Each task streams its records into files with names of its own, so a task
    that is run again leaves no half file in the result: only files of the task
    that succeeded are listed. The list is written before it is returned.
    """
    spark = pages.sparkSession
    root = _qualified(spark, folder or new_run_dir(spark, "warc"))
    dictionary = spark.sparkContext.broadcast(train_dictionary(pages, html_col))
    html = F.coalesce(html_col, F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha"))
    # Only payloads that several pages share need a look-up; their texts aren't needed for it.
    shared = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha")
              .agg(F.max("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("sha", "first_id"))
    linked = rows.join(shared, "sha", "left").select("id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, folder_path = fs.FileSystem.from_uri(root)
        place.create_dir(folder_path, recursive=True)
        learned = dictionary.value
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(learned) if learned else None)
        out, path, records, size = None, "", 0, 0
        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("id", "url", "html", "refers_to"))):
                page_id, url, text, refers_to = (x.as_py() for x in row)
                if out is None:
                    path, records = f"{folder_path}/{uuid.uuid4().hex}.warc.zst", 0
                    out = place.open_output_stream(path)
                    size = out.write(struct.pack("<II", DICTIONARY_MAGIC, len(learned)) + learned)
                payload = text.encode("utf-8", "surrogatepass")
                size += out.write(packer.compress(_record(page_id, url, payload, payload_digest(payload), refers_to)))
                records += 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield _listed(path, records, size)
        if out is not None:
            out.close()
            yield _listed(path, records, size)

    files = f"{root}-files"
    linked.mapInArrow(store, "path string, records bigint, bytes bigint").write.parquet(files)
    scheme = root[:root.index(":")] if ":" in root else "file"
    prefix = root[:root.index("/", len(scheme) + 3)] if root.startswith(f"{scheme}://") and not root.startswith(f"{scheme}:///") else f"{scheme}:"
    return spark.read.parquet(files).withColumn("path", F.concat(F.lit(prefix), F.when(F.col("path").startswith("/"), F.col("path")).otherwise(F.concat(F.lit("/"), "path"))))


def _listed(path: str, records: int, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": [path], "records": [records], "bytes": [size]})


def _frames(stream) -> Iterator[bytes]:
    """The records of one archive, one at a time."""
    magic, length = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive has no dictionary frame")
    learned = stream.read(length)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(learned) if learned else None)
    rest = stream.read(CHUNK)
    while rest:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not rest:
                rest = stream.read(CHUNK)
                if not rest:
                    raise ValueError("the archive ends inside a record")
            # Small steps: what a record leaves over is copied once for each record.
            parts.append(frame.decompress(rest[:8192]))
            rest = frame.unused_data + rest[8192:] if frame.eof else rest[8192:]
        yield b"".join(parts)
        rest = rest or stream.read(CHUNK)


def parse_record(record: bytes) -> dict:
    """Headers and payload of one record: id, url, type, the full payload's size and digest, what it refers to, and the payload (null for a revisit)."""
    head, block = record[:-4].split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, payload = block.split(b"\r\n\r\n", 1)
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    number = lambda name: None if name in (None, _name(None)) else int(name[len("<urn:page:"):-1])
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": number(fields.get("WARC-Refers-To")),
            "payload": None if revisit else payload}


RECORDS = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"


def read_archives(files: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of the archives in ``files`` (column ``path``), one row each; with ``payloads``, their contents too.

    A response's size and digest are computed anew from its payload, and a payload that doesn't fit its digest is an error.
    """
    schema = RECORDS + (", payload binary" if payloads else "")
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    names = [part.split()[0] for part in schema.split(", ")]

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                place, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with place.open_input_stream(name) as stream:
                    for record in _frames(stream):
                        row = parse_record(record)
                        if row["payload"] is not None:
                            row["payload_bytes"] = len(row["payload"])
                            if payload_digest(row["payload"]) != row["payload_digest"]:
                                raise ValueError(f"the payload of page {row['page_id']} doesn't fit its digest")
                        rows.append(row if payloads else row | {"payload": None})
                        held += len(record)
                        if len(rows) >= 2000 or payloads and held >= 1 << 24:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    spread = files.select("path").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(load, schema)
