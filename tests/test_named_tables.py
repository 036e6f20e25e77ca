"""Named tables: declared rules hold or nothing is published, and staging appends. All rows and files are made up for the tests."""

import datetime as dt
import io
import uuid
import zipfile

import pytest

from pricelake.plans import named_tables
from pricelake.sources.store import ConstraintViolation
from pricelake.specs import MASTER_NAMES, MASTER_SCHEMA, PRICE_SCHEMA

DAY = dt.date(2024, 1, 2)


@pytest.fixture()
def database(spark, scratch):
    name = f"test_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    return name


def master(spark, *rows):
    base = {f.name: DAY if f.dataType.simpleString() == "date" else "x" for f in MASTER_SCHEMA} | {"cusips": None}
    return spark.createDataFrame([tuple((base | r)[n] for n in MASTER_NAMES) for r in rows], MASTER_SCHEMA)


def prices(spark, *keys):
    return spark.createDataFrame([(k, d, 1.0, None, 1.0, 1.0, 5.0, 1.0, 1.0, None) for k, d in keys], PRICE_SCHEMA)


def test_tables_are_found_with_types_required_columns_and_keys(spark, database):
    stored = prices(spark, (1, DAY), (9, DAY)).select(*reversed(PRICE_SCHEMA.names))
    named_tables.publish_tables(database, [(named_tables.TICKERS, master(spark, {"permaticker": 1}, {"permaticker": 2, "cusips": "c"})), (named_tables.PRICES, stored)])
    assert spark.sql(f"SELECT count(*) FROM {database}.prices p JOIN {database}.tickers t USING (permaticker)").first()[0] == 1
    found = {(r.table_name, r.column_name): tuple(r)[1:2] + tuple(r)[3:] for r in named_tables.declared_columns(spark, database, ["TICKERS", "PRICES"]).collect()}
    assert len(found) == 38
    assert found["TICKERS", "permaticker"] == (2, "bigint", True, 1, 2, 2)
    assert found["TICKERS", "cusips"] == (8, "string", False, None, 2, 1)
    assert found["PRICES", "date"] == (2, "date", True, 2, 2, 2)
    assert found["PRICES", "lastupdated"] == (10, "timestamp_ntz", False, None, 2, 0)
    with pytest.raises(ValueError, match="exists already"):
        named_tables.publish_tables(database, [(named_tables.PRICES, stored)])


@pytest.mark.parametrize("keys", [[(1, DAY), (1, DAY)], [(1, None)], [(None, DAY)]])
def test_one_bad_row_publishes_neither_table(spark, database, keys):
    with pytest.raises(ConstraintViolation, match="PRICES"):
        named_tables.publish_tables(database, [(named_tables.TICKERS, master(spark, {"permaticker": 1})), (named_tables.PRICES, prices(spark, *keys))])
    assert spark.catalog.listTables(database) == []


def test_missing_required_text_is_refused(spark, database):
    with pytest.raises(ConstraintViolation, match="TICKERS"):
        named_tables.publish_tables(database, [(named_tables.TICKERS, master(spark, {"permaticker": 1, "name": None}))])


def archive(member, text):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr(member, text)
    return out.getvalue()


def test_staging_twice_doubles_rows_and_matches_names(spark, database, scratch):
    files = [
        ("in/1/PRICES.csv", b"close,ticker,date\n5,AAA,2024-01-02\n,BBB,2024-01-03\n"),
        ("in/2/PRICES.zip", archive("PRICES.csv", "ticker,date\nCCC,2024-01-04\n")),
        ("in/3/PRICES.csv", b"ticker,unknown\nDDD,1\n"),  # refused
        ("in/4/TICKERS.csv", b"ticker,permaticker\n"),
    ]
    files = spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")
    for times in (1, 2):
        names = named_tables.stage_by_name(files, database, scratch)
        assert names == ["STG_PRICES", "STG_TICKERS"]
        rows = named_tables.staged_columns(spark, database, names).collect()
        found = {(r.table_name, r.column_name): (r.records, r.filled) for r in rows}
        assert len(rows) == 38 and found["STG_TICKERS", "ticker"] == (0, 0)
        assert found["STG_PRICES", "ticker"] == (3 * times, 3 * times)
        assert found["STG_PRICES", "close"] == (3 * times, times)
        assert found["STG_PRICES", "open"] == (3 * times, 0)
    assert {r.ticker: r.close for r in spark.table(f"{database}.stg_prices").collect()} == {"AAA": "5", "BBB": "", "CCC": None}


def test_existing_table_with_other_columns_keeps_them(spark, database, scratch):
    spark.sql(f"CREATE TABLE {database}.STG_PRICES (note STRING, ticker STRING) USING parquet")
    spark.sql(f"INSERT INTO {database}.STG_PRICES VALUES ('kept', 'OLD')")
    files = spark.createDataFrame([("in/PRICES.csv", bytearray(b"ticker,date\nAAA,2024-01-02\n"))], "path string, content binary")
    named_tables.stage_by_name(files, database, scratch)
    assert {tuple(r) for r in spark.table(f"{database}.STG_PRICES").collect()} == {("kept", "OLD"), (None, "AAA")}
