"""Declared shapes of the security master and the price history.

One spec drives typing, width checks, not-null checks and table schemas, so the
rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str  # "text", "char", "id", "date", "number", "timestamp"
    width: int | None = None
    nullable: bool = True
    staged_as: str | None = None

    @property
    def source(self) -> str:
        return self.staged_as or self.name


# The security master's 28 columns in file order: name, kind, width, nullable.
MASTER_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("table", "char", 3, False),
    ColumnSpec("permaticker", "id", None, False),
    ColumnSpec("ticker", "text", 50, False),
    ColumnSpec("name", "text", 255, False),
    ColumnSpec("exchange", "text", 50, False),
    ColumnSpec("isdelisted", "text", 1, False),
    ColumnSpec("category", "text", 255, False),
    ColumnSpec("cusips", "text", 50, True),
    ColumnSpec("siccode", "text", 50, True),
    ColumnSpec("sicsector", "text", 255, True),
    ColumnSpec("sicindustry", "text", 255, True),
    ColumnSpec("famasector", "text", 255, True),
    ColumnSpec("famaindustry", "text", 255, True),
    ColumnSpec("sector", "text", 255, True),
    ColumnSpec("industry", "text", 255, True),
    ColumnSpec("scalemarketcap", "text", 255, True),
    ColumnSpec("scalerevenue", "text", 255, True),
    ColumnSpec("relatedtickers", "text", 255, True),
    ColumnSpec("currency", "char", 3, False),
    ColumnSpec("location", "text", 255, True),
    ColumnSpec("lastupdated", "date", None, False),
    ColumnSpec("firstadded", "date", None, False),
    ColumnSpec("firstpricedate", "date", None, False),
    ColumnSpec("lastpricedate", "date", None, False),
    ColumnSpec("firstquarter", "date", None, True),
    ColumnSpec("lastquarter", "date", None, True),
    ColumnSpec("secfilings", "text", 500, False),
    ColumnSpec("companysite", "text", 255, True),
)

MASTER_KEY = "permaticker"
MASTER_NAMES: tuple[str, ...] = tuple(c.name for c in MASTER_COLUMNS)
MASTER_VALUE_NAMES: tuple[str, ...] = tuple(n for n in MASTER_NAMES if n != MASTER_KEY)
MASTER_REQUIRED: tuple[str, ...] = tuple(c.name for c in MASTER_COLUMNS if not c.nullable)
MASTER_DATES: tuple[str, ...] = tuple(c.name for c in MASTER_COLUMNS if c.kind == "date")

# Staged price columns in the order the vendor delivers them.
PRICE_STAGED_NAMES: tuple[str, ...] = (
    "ticker", "date", "open", "high", "low", "close", "volume",
    "closeadj", "closeunadj", "lastupdated",
)

# The price history's 10 columns; staged names for the renamed ones.
PRICE_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("permaticker", "id", None, False),
    ColumnSpec("date", "date", None, False),
    ColumnSpec("open_price", "number", None, True, "open"),
    ColumnSpec("high_price", "number", None, True, "high"),
    ColumnSpec("low_price", "number", None, True, "low"),
    ColumnSpec("close_price", "number", None, True, "close"),
    ColumnSpec("volume", "number", None, True, "volume"),
    ColumnSpec("close_price_adjusted", "number", None, True, "closeadj"),
    ColumnSpec("close_price_unadjusted", "number", None, True, "closeunadj"),
    ColumnSpec("lastupdated", "timestamp", None, True),
)

PRICE_KEY: tuple[str, ...] = ("permaticker", "date")
PRICE_NAMES: tuple[str, ...] = tuple(c.name for c in PRICE_COLUMNS)

_SPARK_TYPES = {
    "text": T.StringType(),
    "char": T.StringType(),
    "id": T.LongType(),
    "date": T.DateType(),
    "number": T.DoubleType(),
    "timestamp": T.TimestampNTZType(),
}


def schema_of(columns: tuple[ColumnSpec, ...]) -> T.StructType:
    """The typed table schema for a column spec."""
    return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.kind], True) for c in columns])


def staged_schema(names: tuple[str, ...]) -> T.StructType:
    """An all-text staging schema in the given column order."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


MASTER_SCHEMA = schema_of(MASTER_COLUMNS)
PRICE_SCHEMA = schema_of(PRICE_COLUMNS)
MASTER_STAGED_SCHEMA = staged_schema(MASTER_NAMES)
PRICE_STAGED_SCHEMA = staged_schema(PRICE_STAGED_NAMES)

# Report defaults: the short-history threshold and its warning text (typo kept,
# since downstream consumers match on it).
SHORT_HISTORY_ROWS = 250
SHORT_HISTORY_WARNING = "WARNING: Less that a year of data is available"
