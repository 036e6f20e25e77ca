"""The feed jobs against a plain-Python reading of the delivered files."""

import csv
import io
import zipfile

import pyarrow.parquet as pq
import pytest

from pricelake import jobs
from pricelake.specs import MASTER_NAMES, PRICE_STAGED_NAMES

COLUMNS = {"PRICES": PRICE_STAGED_NAMES, "TICKERS": MASTER_NAMES}


def read_by_hand(path, content):
    """(target, reason, records) for one delivered file."""
    name = path.rsplit("/", 1)[-1]
    target = name.split(".")[0]
    raw = content
    if name.endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            return target, "unreadable", []
        if f"{target}.csv" not in archive.namelist():
            return target, "missing_member", []
        try:
            raw = archive.read(f"{target}.csv")
        except (zipfile.BadZipFile, EOFError, OSError):
            return target, "unreadable", []
    rows = [r for r in csv.reader(io.StringIO(raw.decode("utf-8-sig"), newline="")) if r]
    if not rows:
        return target, "unreadable", []
    header, records = rows[0], rows[1:]
    if any(not h.strip() for h in header) or len(set(header)) != len(header) or set(header) - set(COLUMNS[target]):
        return target, "bad_header", []
    if any(len(r) != len(header) for r in records):
        return target, "bad_record", []
    return target, None, [dict(zip(header, r)) for r in records]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_jobs_match_plain_reading(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    files = pq.read_table(f"{tables}/feed_archives.parquet").to_pylist()
    expected = {f["path"]: read_by_hand(f["path"], f["content"]) for f in files}

    reasons = {r.path: r.reason for r in jobs.archive_member_check(spark, tables).collect()}
    assert reasons == {p: e[1] for p, e in expected.items() if e[1] is not None}

    for target, job in (("PRICES", jobs.zip_csv_scan), ("TICKERS", jobs.ticker_archive_scan)):
        got = sorted(
            (r["path"], r["record"], tuple(r[c] for c in COLUMNS[target]))
            for r in (row.asDict() for row in job(spark, tables).collect())
        )
        want = sorted(
            (p, i, tuple(rec.get(c) for c in COLUMNS[target]))
            for p, (t, reason, recs) in expected.items() if t == target and reason is None
            for i, rec in enumerate(recs, start=1)
        )
        assert got == want

    report = {r.path: (r.status, r.records) for r in jobs.ingest_feeds(spark, tables).collect()}
    assert report == {
        p: ("loaded", len(recs)) if reason is None else ("rejected", 0) for p, (t, reason, recs) in expected.items()
    }


def header_by_hand(path, content):
    name = path.rsplit("/", 1)[-1]
    target = name.split(".")[0]
    raw = content
    if name.endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            raw = archive.read(f"{target}.csv")
        except (zipfile.BadZipFile, KeyError, EOFError, OSError):
            return "unreadable", None
    rows = [r for r in csv.reader(io.StringIO(raw.decode("utf-8-sig"), newline="")) if r]
    if not rows:
        return "unreadable", None
    header = rows[0]
    if any(not h.strip() for h in header) or len(set(header)) != len(header):
        return "bad_header", None
    return "ok", header


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_schemas_match_plain_reading(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    files = pq.read_table(f"{tables}/feed_archives.parquet").to_pylist()
    got = {}
    for r in jobs.csv_header_schema(spark, tables).collect():
        got.setdefault(r.path, []).append((r.position, r.column_name, r.data_type, r.status))
    want = {}
    for f in files:
        status, header = header_by_hand(f["path"], f["content"])
        if status == "ok":
            want[f["path"]] = [(i, h, "string", "ok") for i, h in enumerate(header, start=1)]
        else:
            want[f["path"]] = [(0, None, None, status)]
    assert {p: sorted(v) for p, v in got.items()} == want
