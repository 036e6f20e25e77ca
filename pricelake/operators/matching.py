"""Finding out which security an unknown price symbol is, from the bars it was delivered with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import parse_date, parse_number, symbol_key
from pricelake.functions import sql as _sql
from pricelake.operators.conform import UNMATCHED_PRICE_ROWS_SQL, price_field_failures

#: Staged columns that identify a bar on a date, with their names in the history.
EVIDENCE = {"open": "open_price", "high": "high_price", "low": "low_price", "close": "close_price", "volume": "volume"}


def identify_unmatched_symbols(unmatched: DataFrame, history: DataFrame) -> DataFrame:
    """Each unmatched symbol with every security that has an equal stored bar on some date.

    ``unmatched`` has staged price rows; those with a NULL symbol, no date or
    an unreadable field are no evidence. A bar agrees with a stored one of the
    same date if open, high, low, close and volume are filled and equal in
    both. ``agreeing_dates`` counts the dates on which any of the symbol's
    bars does, ``shared_dates`` those on which both have a bar at all.

    Bars are joined on date and values together, so a date that all symbols
    share, or a price that recurs for years, brings no group together; the
    stored dates are then read for the candidates only.
    """
    readable = F.size(price_field_failures(unmatched, require_date=True)) == 0
    values = [parse_number(staged).alias(name) for staged, name in EVIDENCE.items()]
    row = F.struct(symbol_key("ticker").alias("ticker"), parse_date("date").alias("date"), *values, readable.alias("readable"))
    bars = unmatched.select(F.inline(F.filter(F.array(row), lambda r: r["readable"] & r["ticker"].isNotNull()))).drop("readable").distinct()

    on = ["date", *EVIDENCE.values()]  # a NULL is equal to nothing
    agreeing = bars.join(history.select("permaticker", *on), on).select("ticker", "permaticker", "date").distinct()
    found = agreeing.groupBy("ticker", "permaticker").agg(F.count("*").alias("agreeing_dates"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    dates = bars.select("ticker", "date").distinct().join(found.select("ticker", "permaticker"), "ticker")
    shared = dates.join(history.select("permaticker", "date"), ["permaticker", "date"]).groupBy("ticker", "permaticker").agg(F.count("*").alias("shared_dates"))
    return found.join(shared, ["ticker", "permaticker"]).select("ticker", "permaticker", "agreeing_dates", "shared_dates", "first_date", "last_date")


# ------------------------------------------------------------- results as SQL

_NUMBERS = ("open", "high", "low", "close", "volume", "closeadj", "closeunadj")
_BAD = " OR ".join([f"{_sql.parse_date('u.date')} IS NULL", _sql.fails("u.lastupdated", _sql.parse_timestamp("u.lastupdated")),
                    *(_sql.fails(f"u.{c}", _sql.parse_number(f"u.{c}")) for c in _NUMBERS)])

IDENTIFY_UNMATCHED_SYMBOLS_SQL = f"""
WITH b AS (SELECT DISTINCT {_sql.symbol_key('u.ticker')} AS ticker, {_sql.parse_date('u.date')} AS date,
                  {", ".join(f"{_sql.parse_number('u.' + s)} AS {n}" for s, n in EVIDENCE.items())}
           FROM ({UNMATCHED_PRICE_ROWS_SQL}) u WHERE u.ticker IS NOT NULL AND NOT ({_BAD})),
a AS (SELECT b.ticker, h.permaticker, count(DISTINCT b.date) AS agreeing_dates, min(b.date) AS first_date, max(b.date) AS last_date
      FROM b JOIN price_history h ON h.date = b.date AND {" AND ".join(f"h.{n} = b.{n}" for n in EVIDENCE.values())}
      GROUP BY b.ticker, h.permaticker)
SELECT a.ticker, a.permaticker, a.agreeing_dates,
       (SELECT count(DISTINCT b.date) FROM b JOIN price_history h ON h.date = b.date WHERE b.ticker = a.ticker AND h.permaticker = a.permaticker) AS shared_dates,
       a.first_date, a.last_date
FROM a
"""
