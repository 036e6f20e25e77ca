"""Decoding delivered feed files on executors.

A delivered file is a ZIP archive holding one CSV member, or a plain CSV.
Decoding is the one step Spark's built-in readers cannot do (they read a ZIP
as garbage without an error), so it runs in Python inside ``mapInArrow``:
each task streams its files' members through Python's ``csv`` module and
emits Arrow batches of bounded size. Nothing else happens here; mapping
fields to columns, judging files and joining run in Spark.

Every file yields a ``header`` row (the header's field names), one
``record`` row per data record (numbered from 1, blank lines skipped), and
one ``end`` row holding the record count and, if the file is bad, the first
problem found while reading: ``unreadable``, ``missing_member`` or
``bad_record``. Records of a file that turns out bad are still emitted;
callers drop them by joining with the ``end`` rows, so no file is ever held
in memory whole.
"""

from __future__ import annotations

import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa

DECODED_SCHEMA = pa.schema([
    ("path", pa.string()),
    ("kind", pa.string()),
    ("record", pa.int32()),
    ("fields", pa.list_(pa.string())),
    ("detail", pa.string()),
])
DECODED_DDL = "path string, kind string, record int, fields array<string>, detail string"

BATCH_ROWS = 8192

csv.field_size_limit(sys.maxsize)


def target_of(path: str) -> tuple[str | None, str | None]:
    """(target, member) from a file name: PRICES.zip holds PRICES.csv, and so on.

    A plain CSV has no member. Unknown names give (None, None).
    """
    name = path.rsplit("/", 1)[-1]
    for target in ("PRICES", "TICKERS"):
        if name == f"{target}.zip":
            return target, f"{target}.csv"
        if name == f"{target}.csv":
            return target, None
    return None, None


# Hadoop object-store schemes and the Arrow file system that reads them.
HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _open_binary(path: str, content: bytes | None):
    if content is not None:
        return io.BytesIO(content)
    from pyarrow import fs as pafs

    scheme, sep, rest = path.partition("://")
    if sep and scheme in HADOOP_SCHEMES:
        path = f"{HADOOP_SCHEMES[scheme]}://{rest}"
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


# What reading a damaged, encrypted or unusually compressed archive, or text that is no CSV, raises.
BAD_FILE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, ValueError, RuntimeError, csv.Error)


class _Batcher:
    def __init__(self) -> None:
        self.cols: dict[str, list] = {f.name: [] for f in DECODED_SCHEMA}

    def add(self, path, kind, record, fields, detail) -> None:
        self.cols["path"].append(path)
        self.cols["kind"].append(kind)
        self.cols["record"].append(record)
        self.cols["fields"].append(fields)
        self.cols["detail"].append(detail)

    def __len__(self) -> int:
        return len(self.cols["path"])

    def flush(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(self.cols, schema=DECODED_SCHEMA)
        self.cols = {f.name: [] for f in DECODED_SCHEMA}
        return batch


def _decode_one(path: str, content: bytes | None, out: _Batcher) -> Iterator[pa.RecordBatch]:
    target, member = target_of(path)
    records = 0
    detail = None
    try:
        raw = _open_binary(path, content)
        archive = None
        if member is not None:
            try:
                archive = zipfile.ZipFile(raw)
            except BAD_FILE:
                out.add(path, "end", 0, None, "unreadable")
                return
            names = [info.filename for info in archive.infolist()]
            if member not in names:
                out.add(path, "end", 0, None, "missing_member")
                return
            raw = archive.open(member)
        text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
        reader = csv.reader(text, strict=True)
        header = None
        for row in reader:
            if not row:
                continue
            if header is None:
                header = row
                out.add(path, "header", 0, header, None)
                continue
            records += 1
            if detail is None and len(row) != len(header):
                detail = "bad_record"
            out.add(path, "record", records, row, None)
            if len(out) >= BATCH_ROWS:
                yield out.flush()
        if header is None:
            detail = detail or "unreadable"
    except BAD_FILE:
        detail = "unreadable"
    except OSError:
        if content is None:
            raise  # the storage failed, not the file: Spark tries the task again
        detail = "unreadable"
    out.add(path, "end", records, None, detail)


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: decode every file of the input batches.

    Input columns: ``path`` and, optionally, ``content``; without content the
    file is opened by path through Arrow's file systems, so an archive is
    streamed instead of loaded whole.
    """
    out = _Batcher()
    for batch in batches:
        paths = batch.column("path").to_pylist()
        has_content = "content" in batch.schema.names
        for i, path in enumerate(paths):
            content = batch.column("content")[i].as_py() if has_content else None
            yield from _decode_one(path, content, out)
            if len(out) >= BATCH_ROWS:
                yield out.flush()
    if len(out):
        yield out.flush()
