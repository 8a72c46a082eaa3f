"""Web archives compressed record by record with a shared dictionary.

Web pages resemble each other, but a compressed record must be readable on its own. So a Zstandard
dictionary is built from a sample of the pages, each file starts with it in a skippable frame, and
every record is a frame of its own that uses it. A page whose content another page has already is
archived as a revisit: a record that names the first page and leaves the content out.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermark.llm.common import saved
from covermark.sources.store import scratch_path

#: First bytes of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
CHUNK = 64 << 10
#: Shorter contents are archived again instead of revisited.
LEAST_REVISITED = 100
READ = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def build_dictionary(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", samples: int = 1_000, piece: int = 8_000, size: int = 64 << 10
) -> bytes:
    """A dictionary from a piece of each of about ``samples`` pages; empty if no page has content.

    Pages are drawn by their ids, so one that recurs often is no likelier than others, and a piece may lie
    anywhere in its page. Where there is too little to learn from, the pieces themselves are the dictionary.
    """
    rows = pages.count()
    if not rows:
        return b""
    html, drawn = F.col(html_col), F.xxhash64(F.lit("page"), F.col(id_col))
    start = F.pmod(F.xxhash64(F.lit("piece"), F.col(id_col)), F.greatest(F.length(html) - piece, F.lit(0)) + 1) + 1
    pieces = pages.where((F.length(html) > 0) & (F.pmod(drawn, F.lit(rows)) < samples))
    texts = [r["html"].encode() for r in pieces.select(html.substr(start.cast("int"), F.lit(piece)).alias("html")).limit(2 * samples).collect()]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(texts)[:size]


def record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which states the content's length."""
    name = f"urn:page:{page_id}" if page_id is not None else uuid.uuid4().urn
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or name)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records to one archive file."""

    def __init__(self, file: BinaryIO, dictionary: bytes):
        self.file = file
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        self.compressor = zstandard.ZstdCompressor(**shared)
        self.size = 0
        if dictionary:
            self._write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.size += len(data)

    def add(self, content: bytes) -> None:
        self._write(self.compressor.compress(content))


def frames(file: BinaryIO, reader: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    """The content of each compressed frame from the file's position on."""
    data = file.read(CHUNK)
    while data:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not (data := data or file.read(CHUNK)):
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield b"".join(parts)
        data = data or file.read(CHUNK)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive file, one record in memory at a time."""
    start = file.read(8)
    magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
    if magic == DICTIONARY_MAGIC:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    else:
        reader = zstandard.ZstdDecompressor()
        file.seek(0)
    for content in frames(file, reader):
        head, _, rest = content.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Archive every page under ``folder``, which all executors must reach; returns the files' paths.

    NULL content is empty. Of pages with equal content of ``LEAST_REVISITED`` bytes or more the one
    with the smallest id holds it and the others revisit it; repeated rows of that page hold it
    again. A task writes files of about ``file_bytes``. Only the returned files count: a task that
    was lost may leave others behind. ``date`` is the time of the crawl. Pages without an id always hold
    their content, since nothing could refer to them; their records have random names.

    Which pages revisit others is found from ids and digests alone. The pages themselves are shuffled once,
    by id, so copies of one page don't meet.
    """
    dictionary = pages.sparkSession.sparkContext.broadcast(build_dictionary(pages, id_col, html_col))
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest")
    )
    long = saved(rows.where(F.octet_length("html") >= LEAST_REVISITED).select("page_id", F.unhex("digest").alias("digest")))
    repeated = (
        long.groupBy(F.col("digest").alias("of"))
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last")
        .select("of", "first")
    )
    revisits = long.join(repeated, (F.col("digest") == F.col("of")) & (F.col("page_id") != F.col("first")))
    revisits = revisits.select("page_id", F.lower(F.hex("digest")).alias("digest"), F.col("first").alias("refers_to")).distinct()
    records = rows.join(revisits, ["page_id", "digest"], "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html", "digest", F.col("refers_to").cast("string").alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        file, writer, done = None, None, []
        for batch in batches:
            for page_id, url, text, digest, other in batch.itertuples(index=False):
                if writer is None or writer.size >= file_bytes:
                    if file:
                        file.close()
                    path = f"{root}/{uuid.uuid4().hex}.warc.zst"
                    file = store.open_output_stream(path, compression=None)
                    writer = ArchiveWriter(file, dictionary.value)
                    done.append(path)
                writer.add(record(page_id, url, text.encode(), digest, other, date))
        if file:
            file.close()
        yield pd.DataFrame({"path": done})

    return saved(records.mapInPandas(write, "path string"))


def read_archives(paths: DataFrame, folder: str) -> DataFrame:
    """The records of the archive files in column ``path``: one row per page.

    Length and digest are those of the page's whole content. For a response both are taken from the
    content that was read, for a revisit, whose ``payload`` is NULL, from its headers.
    """

    def rows(path: str, store: fs.FileSystem) -> Iterator[tuple]:
        with store.open_input_file(path) as file:
            for headers, block in read_records(file):
                name = headers["WARC-Record-ID"]
                page_id = int(name[len("<urn:page:") : -1]) if name.startswith("<urn:page:") else None
                http, _, payload = block.partition(b"\r\n\r\n")
                if headers["WARC-Type"] == "response":
                    digest = hashlib.sha256(payload).hexdigest()
                    yield page_id, headers["WARC-Target-URI"], payload, len(payload), digest, "response", None
                else:
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    first = int(headers["WARC-Refers-To"][len("<urn:page:") : -1])
                    yield page_id, headers["WARC-Target-URI"], None, length, digest, "revisit", first

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        columns = [c.split()[0] for c in READ.split(", ")]

        def table(ready: list[tuple]) -> pd.DataFrame:
            # Ids must not become floating-point numbers where some are missing.
            values = dict(zip(columns, zip(*ready) if ready else [[]] * len(columns)))
            return pd.DataFrame({c: pd.array(v, "Int64") if c in ("page_id", "refers_to") else list(v) for c, v in values.items()})

        for batch in batches:
            for path in batch["path"]:
                ready, held = [], 0
                for row in rows(path, store):
                    ready.append(row)
                    held += len(row[2] or b"")
                    if held > 16 << 20 or len(ready) >= 10_000:
                        yield table(ready)
                        ready, held = [], 0
                yield table(ready)

    return paths.mapInPandas(read, READ)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the session's shared work folder."""
    return scratch_path(pages.sparkSession, "archives")
