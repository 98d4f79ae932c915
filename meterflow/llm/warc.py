"""Write web pages to WARC files compressed with a dictionary, and read them back.

Pages from the same sites repeat the same markup, which a compressor that starts anew with
each record cannot use. Each file's dictionary is therefore built from its own records and
stands in a skippable frame at the file's start; every record is a Zstandard frame
of its own, so that it can be read by its offset.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from typing import BinaryIO

import pandas as pd
import zstandard as zstd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the skippable frame that holds the dictionary.
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
DICTIONARY_BYTES = 32 << 10
#: Records whose first bytes the dictionary is built from, and how many bytes of each.
SAMPLE_RECORDS, SAMPLE_BYTES = 200, 8 << 10
FILE_BYTES = 256 << 20
LEVEL = 3
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response with the payload, or a revisit that only refers to the page `original`."""
    http = _HTTP.format(len(payload)).encode()
    block = http if original is not None else http + payload
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        # A line break in an address would end the field.
        ("WARC-Target-URI", "".join((url or "").splitlines())),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if original is not None:
        fields.append(("WARC-Refers-To", _record_id(original)))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstd.ZstdCompressionDict:
    """A dictionary from the starts of records; from few records, the starts themselves."""
    samples = [r[:SAMPLE_BYTES] for r in records]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstd.ZstdError:
        return zstd.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstd.DICT_TYPE_RAWCONTENT)


def write_archive(out: BinaryIO, records: Iterator[bytes], most: int = FILE_BYTES) -> int:
    """Write records until the file has `most` bytes or they end; returns how many."""
    waiting = list(islice(records, SAMPLE_RECORDS))
    if not waiting:
        return 0
    shared = _dictionary(waiting)
    stored = shared.as_bytes()
    out.write(DICTIONARY_FRAME + len(stored).to_bytes(4, "little") + stored)
    compressor = zstd.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
    count, size = 0, 0
    for record in waiting:
        size += out.write(compressor.compress(record))
        count += 1
    while size < most and (record := next(records, None)) is not None:
        size += out.write(compressor.compress(record))
        count += 1
    return count


def read_archive(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the block of each record of a file that `write_archive` wrote."""
    if source.read(4) != DICTIONARY_FRAME:
        raise ValueError("the file doesn't start with a dictionary")
    stored = source.read(int.from_bytes(source.read(4), "little"))
    kind = zstd.DICT_TYPE_FULLDICT if stored[:4] == b"\x37\xa4\x30\xec" else zstd.DICT_TYPE_RAWCONTENT
    shared = zstd.ZstdCompressionDict(stored, dict_type=kind)
    plain = io.BufferedReader(zstd.ZstdDecompressor(dict_data=shared).stream_reader(source, read_across_frames=True))
    while line := plain.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields = {}
        while (line := plain.readline().decode()) != "\r\n":
            name, _, value = line.rstrip("\r\n").partition(": ")
            fields[name] = value
        yield fields, plain.read(int(fields["Content-Length"]))
        plain.read(4)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive (page_id, url, html) rows under `folder`; returns (file, records) of the files.

    `folder` is a new one that every executor reaches, a local path or a URI. The payload is
    the html in UTF-8, a null one being empty. Of pages with equal payloads of at least
    `least_bytes` bytes, the one with the largest page_id is a response, and the others are revisits that refer to
    it; smaller payloads are always responses. A null page_id counts as the smallest. Every
    task attempt writes files of its own, and the list written to `folder`/files names those of the attempts that
    counted, so a lost executor leaves no half or double file in it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.when(F.octet_length("html") >= least_bytes, F.sha1(F.col("html").cast("binary")))
    # Only payloads that occur more than once have anything to look up.
    firsts = (
        rows.select("page_id", digest.alias("digest"))
        .where("digest is not null")
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1 and original is not null")
        .select("digest", "original")
    )
    known = rows.withColumn("digest", digest).join(firsts, "digest", "left")
    records = known.select("page_id", "url", "html", F.expr("if(page_id <=> original, null, original)").alias("original"))

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        number = lambda x: None if pd.isna(x) else int(x)
        built = (
            build_record(number(page), url, html.encode(), number(original), date)
            for part in parts
            for page, url, html, original in part.astype({"page_id": "Int64", "original": "Int64"}).itertuples(index=False)
        )
        while True:
            name = f"pages-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.zst"
            first = next(built, None)
            if first is None:
                return
            with store.open_output_stream(f"{base}/{name}") as out:
                count = write_archive(out, chain([first], built))
            yield pd.DataFrame({"file": [name], "records": [count]})

    listed = f"{folder}/files"
    records.mapInPandas(write, "file string, records bigint").write.parquet(listed)
    return pages.sparkSession.read.schema("file string, records bigint").parquet(listed)


def read_pages(files: DataFrame, folder: str) -> DataFrame:
    """What the archives named in `files` hold: one row per record.

    Returns page_id, url, html (null for a revisit), payload_bytes and payload_digest of the
    full payload, record_type and refers_to, the page_id of a revisit's response.
    """

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open(folder)
        for part in parts:
            for name in part["file"]:
                with store.open_input_stream(f"{base}/{name}") as source:
                    rows, held = [], 0
                    for fields, block in read_archive(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        full = fields["WARC-Type"] == "response"
                        if full and (len(payload) != length or f"sha1:{payload_digest(payload)}" != fields["WARC-Payload-Digest"]):
                            raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append(
                            (_page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], payload.decode() if full else None, length,
                             fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To")))
                        )
                        held += len(payload)
                        if held > 16 << 20 or len(rows) >= 10_000:
                            yield _frame(rows)
                            rows, held = [], 0
                    if rows:
                        yield _frame(rows)

    # The names are few and short, but each stands for a large file: one task for each.
    return files.repartition(max(1, files.count())).mapInPandas(read, ", ".join(f"{c} {t}" for c, t in _COLUMNS.items()))


_COLUMNS = {
    "page_id": "bigint", "url": "string", "html": "string", "payload_bytes": "bigint",
    "payload_digest": "string", "record_type": "string", "refers_to": "bigint",
}


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=list(_COLUMNS), dtype=object)
    return frame.astype({c: "Int64" for c, t in _COLUMNS.items() if t == "bigint"})
