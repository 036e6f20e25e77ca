"""Damaged files, replaced tables, chained symbols and conflicting writes; all rows are made up for the tests."""

import datetime
import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from pricelake import jobs
from pricelake.functions.parsing import parse_date, parse_timestamp
from pricelake.operators import conform
from pricelake.operators.outliers import price_outlier_scores
from pricelake.sources import store
from pricelake.sources.csvzip import DECODED_DDL, decode_batches
from pricelake.specs import MASTER_NAMES, MASTER_SCHEMA, MASTER_STAGED_SCHEMA, PRICE_SCHEMA, PRICE_STAGED_SCHEMA

SPANS = "permaticker long, ticker string, start_date date, end_date date"


def day(n):
    return datetime.date(2024, 1, 1) + datetime.timedelta(n)


def test_bad_print_in_short_history_is_flagged(spark):
    price = lambda s, i: 100 * (1 + 0.002 * ((i * 7 + s) % 5 - 2))
    rows = [(s, day(i), *[1000.0 if (s, i) == (0, 5) else price(s, i)] * 5) for s in range(6) for i in range(10 if s == 0 else 60)]
    bars = spark.createDataFrame(rows, "permaticker long, date date, open_price double, high_price double, low_price double, close_price double, close_price_adjusted double")
    assert [(r.permaticker, r.date) for r in price_outlier_scores(bars).where("is_outlier").collect()] == [(0, day(5))]


def test_damaged_archive_is_unreadable_and_others_load(spark):
    def archive():
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("PRICES.csv", "ticker,date\n" + "".join(f"T{i},2024-01-0{i % 9 + 1}\n" for i in range(500)))
        return bytearray(out.getvalue())

    good, bad = archive(), archive()
    bad[60:90] = b"\xff" * 30
    files = spark.createDataFrame([("a/PRICES.zip", good), ("b/PRICES.zip", bad)], "path string, content binary")
    ends = {r.path: r.detail for r in files.mapInArrow(decode_batches, DECODED_DDL).where("kind = 'end'").collect()}
    assert ends == {"a/PRICES.zip": None, "b/PRICES.zip": "unreadable"}


def test_only_the_stated_date_and_time_forms_are_read(spark):
    texts = ["2024-01-05", "1/5/2024", "20240105", "+12024-01-01", "0000-01-01", "2024-01-05 09:05:00", "2024-01-05T9:05:00", "2024-01-05T9:05:00.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t").isNotNull(), parse_timestamp("t").isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(True, True)] * 3 + [(False, False)] * 2 + [(False, True)] + [(False, False)] * 2


def test_conflicting_publish_is_refused(spark, scratch):
    rows = spark.range(1)
    base = store.newest_version(spark, scratch)
    first, second = store.write_segment(rows, scratch), store.write_segment(rows, scratch)
    store.publish(spark, scratch, [first], base)
    with pytest.raises(store.ConflictingWrite):
        store.publish(spark, scratch, [second], base)


def test_streams_read_tables_of_many_files_and_notice_new_ones(spark, sf001, scratch):
    tables = f"{scratch}/tables"
    spark.read.parquet(f"{sf001}/security_master.parquet").write.parquet(f"{tables}/security_master.parquet")
    staged = spark.read.parquet(f"{sf001}/stg_prices.parquet").where(F.crc32(F.col("ticker").cast("binary")) % 4 == 0)
    keys = lambda df: sorted(map(tuple, df.select("permaticker", "date").collect()))
    staged.repartition(3).write.parquet(f"{tables}/stg_prices.parquet")
    first = keys(jobs.stream_price_ingest(spark, tables))
    assert first and first == keys(jobs.load_prices(spark, tables))
    staged.where("date < '2018'").repartition(2).write.mode("overwrite").parquet(f"{tables}/stg_prices.parquet")
    second = keys(jobs.stream_price_ingest(spark, tables))
    assert 0 < len(second) < len(first) and second == keys(jobs.load_prices(spark, tables))


def lzma_archive(damaged: bool) -> bytes:
    """An archive with an LZMA member; its data is overwritten on purpose where ``damaged``."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_LZMA) as z:
        z.writestr("PRICES.csv", "ticker,date\n" + "AAA,2024-01-02\n" * 50)
    data = bytearray(out.getvalue())
    if damaged:
        start = data.index(b"PRICES.csv") + len("PRICES.csv")
        data[start + 4 : start + 40] = b"\xff" * 36
    return bytes(data)


def test_damaged_lzma_archive_is_reported(spark):
    files = spark.createDataFrame([("a/PRICES.zip", bytearray(lzma_archive(True))), ("b/PRICES.zip", bytearray(lzma_archive(False)))], "path string, content binary")
    ends = {r.path: (r.record, r.detail) for r in files.mapInArrow(decode_batches, DECODED_DDL).where("kind = 'end'").collect()}
    assert ends == {"a/PRICES.zip": (0, "unreadable"), "b/PRICES.zip": (50, None)}


def test_empty_fixed_width_text_becomes_blanks(spark):
    texts = dict.fromkeys(MASTER_NAMES, "")
    row = conform.conform_securities(spark.createDataFrame([tuple(texts.values()), tuple((texts | {"table": "SEPX", "currency": "U", "isdelisted": "No"}).values())], MASTER_STAGED_SCHEMA)).collect()
    assert [(r.table, r.currency, r.isdelisted, r.name, r.location) for r in row] == [("   ", "   ", "", "", None), ("SEP", "U  ", "N", "", None)]


def test_merge_and_append_follow_their_present_inputs(spark, scratch):
    master = spark.createDataFrame([tuple({"permaticker": 1, "ticker": "AAA"}.get(n) for n in MASTER_NAMES)], MASTER_SCHEMA)
    stored = spark.createDataFrame([(1, dt.date(2024, 1, 2), *[1.0] * 7, None)], PRICE_SCHEMA)

    def deliver(date):
        tables = {"stg_prices": spark.createDataFrame([("AAA", date, *["2"] * 7, "2024-02-01")], PRICE_STAGED_SCHEMA), "security_master": master, "price_history": stored}
        for name, rows in tables.items():
            if name == "stg_prices" or date == "2024-01-03":
                rows.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    for date in ("2024-01-03", "2024-01-04"):  # the second delivery replaces the first
        deliver(date)
        assert {(str(r.date), r.close_price) for r in jobs.merge_price_delta(spark, scratch).collect()} == {("2024-01-02", 1.0), (date, 2.0)}
        assert [jobs.append_prices_checked(spark, scratch).count() for _ in range(2)] == [0, 0]
    deliver("2024-01-02")
    assert [jobs.append_prices_checked(spark, scratch).count() for _ in range(2)] == [1, 1]


def test_feed_scans_decode_files_once(spark, scratch):
    content = bytearray(b"ticker,date\nAAA,2024-01-02\n")
    rows = [(f"{i}/PRICES.csv", dt.datetime(2024, 1, 1), len(content), content) for i in range(3)]
    spark.createDataFrame(rows, "path string, modified timestamp, length long, content binary").write.parquet(f"{scratch}/feed_archives.parquet")
    for job in (jobs.zip_csv_scan, jobs.ticker_archive_scan, jobs.csv_header_schema, jobs.archive_member_check):
        out = job(spark, scratch)
        assert "MapInArrow" not in out._jdf.queryExecution().toString()  # reads what was landed
    assert jobs.zip_csv_scan(spark, scratch).count() == 3
