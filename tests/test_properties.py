import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelake.functions import is_loose_numeric, parse_number
from pricelake.operators import conform
from pricelake.specs import MASTER_NAMES, MASTER_STAGED_SCHEMA, PRICE_STAGED_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

text = st.text(alphabet="0123456789+-.,eE$ aN", max_size=8)


def python_number(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def python_loose(s):
    if s is None:
        return 0
    return int(bool(re.fullmatch(r"\$?[+-]?([0-9][0-9,]*\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s.strip(" "))))


@SETTINGS
@given(st.lists(st.one_of(st.none(), text), min_size=1, max_size=40))
def test_number_parsing_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r[0], r[1]) for r in df.select(parse_number("s"), is_loose_numeric("s")).collect()]
    assert got == [(python_number(v), python_loose(v)) for v in values]


symbols = st.sampled_from(["AAA", "aaa ", "BBB", "bbb", " AAA", "ZZZ", "zzz  ", None])


@SETTINGS
@given(st.lists(symbols, min_size=1, max_size=30))
def test_matched_plus_unmatched_is_staged_when_symbols_unique(spark, tickers):
    master_rows = []
    for i, sym in enumerate(["AAA", "BBB"]):
        values = {n: "" for n in MASTER_NAMES}
        values.update(permaticker=str(i + 1), ticker=sym)
        master_rows.append(tuple(values[n] for n in MASTER_NAMES))
    master = spark.createDataFrame(master_rows, MASTER_STAGED_SCHEMA)
    staged = spark.createDataFrame(
        [(t, "2024-01-02", "1", "1", "1", "1", "1", "1", "1", "") for t in tickers], PRICE_STAGED_SCHEMA
    )
    matched = conform.resolve_symbols(staged, master).count()
    unmatched = conform.unmatched_prices(staged, master).count()
    assert matched + unmatched == len(tickers)
    assert matched == sum(1 for t in tickers if t is not None and t.rstrip(" ").upper() in ("AAA", "BBB"))
