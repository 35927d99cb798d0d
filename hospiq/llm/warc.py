"""Web archives of individually compressed records with a shared dictionary.

An archive is a ``.warc.zst`` file: a skippable frame that holds a Zstandard
dictionary, then one frame per WARC record, each compressed with that
dictionary.  The dictionary is trained on the first records of the archive, so
that short pages compress well and every record can still be read alone.

Pages with equal payloads are stored once: the first is a ``response``, the
others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospiq.llm.common import stored
from hospiq.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_BYTES = 100  # shorter payloads are stored again instead of being referred to
_MANIFEST = "path string, records long, payload_bytes long, file_bytes long"
_RECORD = ("record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, "
           "payload_digest string, payload binary")


def revisits(pages: DataFrame, key: str = "page_id", html: str = "html", least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``digest binary, original``: the smallest key of every payload of ``least_bytes`` or more that occurs again."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    return (pages.where(F.octet_length(html) >= least_bytes)
            .select(F.unhex(F.sha2(payload, 256)).alias("digest"), F.col(key).alias("original"))
            .groupBy("digest").agg(F.min("original").alias("original"), F.count(F.lit(1)).alias("copies"))
            .where("copies > 1").drop("copies"))


def _record(kind: str, page: object, uri: str, payload: bytes, digest: str, original: object) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if kind == "response" else b"")
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{digest}"]
    if kind == "revisit":
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{original}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def train(records: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes and a tenth of the records; their beginning if they are too few to train on."""
    size = min(size, max(1000, sum(map(len, records)) // 10))
    try:
        return zstandard.train_dictionary(size, records, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:size]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   archive_bytes: int = 256 << 20, dictionary_bytes: int = 64 << 10,
                   sample_bytes: int = 4 << 20) -> DataFrame:
    """Archive ``pages`` in ``folder`` and return one row per file: ``path, records, payload_bytes, file_bytes``.

    ``folder`` must be one that all executors reach; any file system that
    Arrow supports will do.  Each task writes archives of its own pages and
    starts a new file after ``archive_bytes`` of records; each dictionary is
    trained on the first ``sample_bytes`` of a file.  A file is moved to its
    final name when it is complete, and a repeated task writes the same names,
    so a lost executor leaves no partial archive.

    A null page is an empty payload, and a null url or key is empty.  Repeated
    keys are written as separate records.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("page"), F.regexp_replace(F.coalesce(F.col(url).cast("string"), F.lit("")), r"[\r\n]+", " ").alias("url"),
                        payload.cast("binary").alias("payload"))
    known = revisits(pages, key, html)
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # Short payloads, such as those of empty pages, are never revisits and stay where they are.
    short = F.octet_length("payload") < LEAST_BYTES
    rows = (rows.where(~short).join(known, "digest", "left").unionByName(rows.where(short), allowMissingColumns=True)
            .withColumn("original", F.when(F.col("original") == F.col("page"), None).otherwise(F.col("original")))
            .select(F.coalesce(F.col("page").cast("string"), F.lit("")).alias("page"), "url", F.lower(F.hex("digest")).alias("digest"), "payload",
                    F.col("original").cast("string").alias("original"), F.spark_partition_id().alias("part")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        files.create_dir(base, recursive=True)
        done: list[tuple[str, int, int, int]] = []
        waiting: list[bytes] = []
        state = {"out": None, "name": "", "n": 0, "raw": 0, "payload": 0, "packer": None}

        def flush() -> None:
            if state["out"] is None:
                state["temporary"] = f"{base}/{state['name']}.{id(waiting)}-{pd.Timestamp.now().value}.part"
                state["out"] = files.open_output_stream(state["temporary"], compression=None)
                words = train(waiting, dictionary_bytes)
                packed = zstandard.ZstdCompressor(level=9).compress(words)
                state["out"].write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
                shared = zstandard.ZstdCompressionDict(words)
                state["packer"] = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
            for record in waiting:
                state["out"].write(state["packer"].compress(record))
            waiting.clear()

        def close() -> None:
            flush()
            size = state["out"].tell()
            state["out"].close()
            final = f"{base}/{state['name']}"
            files.move(state["temporary"], final)
            done.append((f"{folder.rstrip('/')}/{state['name']}", state["n"], state["payload"], size))
            state.update(out=None, n=0, raw=0, payload=0)

        for batch in batches:
            for page, uri, digest, body, original, part in zip(*(batch[c].array for c in batch.columns)):
                if not state["n"]:
                    state["name"] = f"pages-{part:06d}-{len(done):04d}.warc.zst"
                kind = "response" if pd.isna(original) else "revisit"
                record = _record(kind, page, uri, body, digest, original)
                waiting.append(record)
                state["n"] += 1
                state["raw"] += len(record)
                state["payload"] += len(body)
                if state["out"] is not None or state["raw"] >= sample_bytes:
                    flush()
                if state["raw"] >= archive_bytes:
                    close()
        if state["n"]:
            close()
        yield pd.DataFrame(done, columns=["path", "records", "payload_bytes", "file_bytes"])

    return stored(rows.mapInPandas(write, _MANIFEST), "warc-manifest")


def _frames(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    head = stream.read(8)
    words = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        words = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(
            stream.read(struct.unpack("<I", head[4:])[0])))
        head = b""
    unpack = zstandard.ZstdDecompressor(dict_data=words)
    rest = head
    while True:
        rest = rest or stream.read(size)
        if not rest:
            return
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else stream.read(size)
            if not frame.eof and not rest:
                raise ValueError("the archive ends inside a record")
        yield b"".join(parts)


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}


def parse_record(record: bytes) -> tuple:
    """``record_id, record_type, refers_to, target_uri, payload_bytes, payload_digest, payload`` of a record.

    Length and digest are those of the full payload.  A response's payload is
    hashed again and must match its header; a revisit has none of its own.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = block[:int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha256:")
    plain = lambda x: x[len("<urn:page:"):-1] or None if x else None
    if warc["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc['warc-record-id']} does not match its digest")
    return (plain(warc["warc-record-id"]), warc["warc-type"], plain(warc.get("warc-refers-to")),
            warc["warc-target-uri"], int(_headers(http)["content-length"]), digest,
            payload if warc["warc-type"] == "response" else None)


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the files in column ``path``; ``payload`` is null for revisits, or if not asked for.

    Files are read as streams, record by record.  No file gives no row; a
    damaged record stops the job.
    """
    spark = manifest.sparkSession

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _RECORD.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                files, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
                    fs.LocalFileSystem(), path)
                rows, held = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for record in _frames(stream):
                        row = parse_record(record)
                        rows.append(row if with_payload else row[:-1] + (None,))
                        held += len(record) if with_payload else 100
                        if held > 16 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path").repartition(width, "path").mapInPandas(load, _RECORD)


def archive_folder(pages: DataFrame) -> str:
    """A fresh folder for archives below the shared checkpoint folder."""
    return work_dir(pages.sparkSession, "warc")
