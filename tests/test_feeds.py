import datetime as dt
import io
import zipfile


from pricelake.plans import ingest
from pricelake.sources import feeds
from pricelake.specs import PRICE_STAGED_NAMES

# Made-up feed text for these tests; later cases also corrupt archives on purpose.
QUIRKY = '\ufeffa,b,c\r\n1,,""\r\n2,"x ""q"", y", z\r\n\r\n3,"l1\r\nl2",NULL\r\n4,"c:\\",NA\r\n'
EXPECTED = [["1", "", ""], ["2", 'x "q", y', " z"], ["3", "l1\r\nl2", "NULL"], ["4", "c:\\", "NA"]]


def zipped(member: str, text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(member, text.encode("utf-8"))
    return buf.getvalue()


def files_df(spark, files):
    """files: (path, content bytes); modified follows list order."""
    base = dt.datetime(2025, 1, 1)
    rows = [(p, base + dt.timedelta(hours=i), len(c), bytearray(c)) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modified timestamp, length bigint, content binary")


def price_csv(header, rows):
    lines = [",".join(header)] + [",".join(r) for r in rows]
    return "\n".join(lines) + "\n"


def test_zip_and_plain_csv_give_same_records(spark):
    files = files_df(spark, [("in/a/PRICES.zip", zipped("PRICES.csv", QUIRKY)), ("in/b/PRICES.csv", QUIRKY.encode())])
    decoded = feeds.decode_files(files).where("kind = 'record'").collect()
    by_path = {}
    for r in decoded:
        by_path.setdefault(r.path, []).append((r.record, list(r.fields)))
    for path in ("in/a/PRICES.zip", "in/b/PRICES.csv"):
        assert sorted(by_path[path]) == list(enumerate(EXPECTED, start=1))


def test_file_verdicts_and_by_name_mapping(spark):
    cols = list(PRICE_STAGED_NAMES)
    row = ["AAA", "2024-01-02", "1", "2", "0.5", "1.5", "100", "1.4", "1.5", "2024-01-03"]
    reordered = cols[::-1]
    files = files_df(spark, [
        ("x/1/PRICES.zip", zipped("PRICES.csv", price_csv(cols, [row]))),
        ("x/2/PRICES.zip", zipped("PRICES.csv", price_csv(reordered, [row[::-1]]))),
        ("x/3/PRICES.csv", price_csv(cols[:-1], [row[:-1]]).encode()),
        ("x/4/PRICES.csv", price_csv(cols + ["extra"], [row + ["e"]]).encode()),
        ("x/5/PRICES.csv", price_csv(cols, [row, row[:-1]]).encode()),
        ("x/6/PRICES.csv", price_csv(cols, []).encode()),
        ("x/7/PRICES.zip", zipped("PRICES.csv", price_csv(cols, [row]))[:40]),  # truncated on purpose
        ("x/8/PRICES.zip", zipped("prices_20250101.csv", price_csv(cols, [row]))),
        ("x/9/PRICES.csv", price_csv(cols[:2] + [cols[1]] + cols[3:], [row]).encode()),
    ])
    decoded = feeds.decode_files(files)
    verdicts = {r.path: r.reason for r in feeds.file_verdicts(decoded).collect()}
    assert verdicts == {
        "x/1/PRICES.zip": None, "x/2/PRICES.zip": None, "x/3/PRICES.csv": None,
        "x/4/PRICES.csv": "bad_header", "x/5/PRICES.csv": "bad_record", "x/6/PRICES.csv": None,
        "x/7/PRICES.zip": "unreadable", "x/8/PRICES.zip": "missing_member", "x/9/PRICES.csv": "bad_header",
    }
    records = {r.path: r for r in feeds.feed_records(decoded, feeds.file_verdicts(decoded), "PRICES").collect()}
    assert set(records) == {"x/1/PRICES.zip", "x/2/PRICES.zip", "x/3/PRICES.csv"}
    for path in ("x/1/PRICES.zip", "x/2/PRICES.zip"):
        assert [records[path][c] for c in cols] == row
    assert records["x/3/PRICES.csv"].lastupdated is None
    schemas = feeds.header_schemas(decoded)
    status = {r.path: r.status for r in schemas.where("position <= 1").collect()}
    assert status["x/4/PRICES.csv"] == "ok" and status["x/9/PRICES.csv"] == "bad_header"
    assert status["x/7/PRICES.zip"] == "unreadable" and status["x/8/PRICES.zip"] == "unreadable"
    assert schemas.where("path = 'x/6/PRICES.csv'").count() == 10


def test_incremental_ingest_stages_each_file_once(spark, scratch):
    cols = list(PRICE_STAGED_NAMES)
    row = ["AAA", "2024-01-02", "1", "2", "0.5", "1.5", "100", "1.4", "1.5", "2024-01-03"]
    first = [("d/1/PRICES.csv", price_csv(cols, [row, row]).encode()), ("d/2/PRICES.csv", b"not,a\nheader")]
    later = first + [("d/3/PRICES.zip", zipped("PRICES.csv", price_csv(cols, [row])))]
    root = f"{scratch}/inc"
    log1 = ingest.incremental_ingest(files_df(spark, first), root)
    assert {(r.path, r.status, r.records) for r in log1.collect()} == {
        ("d/1/PRICES.csv", "loaded", 2), ("d/2/PRICES.csv", "rejected", 0)}
    ingest.incremental_ingest(files_df(spark, first), root)  # a repeated run adds nothing
    log3 = ingest.incremental_ingest(files_df(spark, later), root)
    assert log3.count() == 3
    assert ingest.staged_from_log(spark, root, "PRICES").count() == 3


def test_ticker_deliveries_apply_in_order(spark):
    from pricelake.specs import MASTER_NAMES
    from tests.test_loads import VALID, typed_master

    def ticker_csv(rows):
        header = list(MASTER_NAMES)
        lines = [",".join(header)]
        for o in rows:
            values = {n: "" for n in header}
            values.update(VALID)
            values.update(o)
            lines.append(",".join(values[n] for n in header))
        return "\n".join(lines) + "\n"

    files = files_df(spark, [
        ("t/1/TICKERS.zip", zipped("TICKERS.csv", ticker_csv([{"permaticker": "1", "name": "Old"}]))),
        ("t/2/TICKERS.csv", ticker_csv([{"permaticker": "1", "name": "New"}, {"permaticker": "1", "name": "Newest"},
                                        {"permaticker": "2", "firstadded": "bad"}]).encode()),
    ])
    decoded = feeds.decode_files(files)
    records = feeds.feed_records(decoded, feeds.file_verdicts(decoded), "TICKERS").join(files.select("path", "modified"), "path")
    master = typed_master(spark, {"permaticker": "1", "name": "Stored"}, {"permaticker": "3"})
    updated, aside = ingest.apply_ticker_deliveries(master, records)
    assert {(r.permaticker, r.name) for r in updated.collect()} == {(1, "Newest"), (3, "Alpha Inc")}
    assert [r.permaticker for r in aside.collect()] == ["2"]


def test_decode_by_path_matches_decode_by_content(spark, scratch):
    import os

    folder = f"{scratch}/landing/d1"
    os.makedirs(folder)
    with open(f"{folder}/PRICES.zip", "wb") as out:
        out.write(zipped("PRICES.csv", QUIRKY))
    with_content = feeds.landing_files(spark, f"{scratch}/landing", with_content=True)
    by_path = feeds.landing_files(spark, f"{scratch}/landing")
    assert "content" not in by_path.columns

    def records(files):
        rows = feeds.decode_files(files).where("kind = 'record'").collect()
        return sorted((r.record, list(r.fields)) for r in rows)

    assert records(by_path) == records(with_content) == list(enumerate(EXPECTED, start=1))


def test_interrupted_incremental_run_is_invisible(spark, scratch):
    from pricelake.specs import PRICE_STAGED_SCHEMA

    cols = list(PRICE_STAGED_NAMES)
    row = ["AAA", "2024-01-02", "1", "2", "0.5", "1.5", "100", "1.4", "1.5", "2024-01-03"]
    files = files_df(spark, [("e/1/PRICES.csv", price_csv(cols, [row, row, row]).encode())])
    root = f"{scratch}/inc"
    # A run stopped after writing its records but before publishing the log.
    spark.createDataFrame([tuple(row)] * 5, PRICE_STAGED_SCHEMA).write.parquet(f"{root}/STG_PRICES/seg-stopped")
    log = ingest.incremental_ingest(files, root)
    assert [(r.path, r.status, r.records) for r in log.collect()] == [("e/1/PRICES.csv", "loaded", 3)]
    assert ingest.staged_from_log(spark, root, "PRICES").count() == 3
