"""Loading daily prices: resolve, type, reduce to one row per key, write.

``load_prices`` is restartable: each run is named by its inputs, writes every
output under a fresh attempt folder and commits the run with one marker, so a
stopped run leaves nothing that a later run reads, and a rerun over unchanged
inputs returns the committed outputs untouched.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import sql as _sql
from pricelake.functions.parsing import INT32_MAX, INT32_MIN
from pricelake.functions import parse_date, symbol_key
from pricelake.operators.conform import (
    RESOLVE_PRICE_SYMBOLS_SQL,
    SYMBOL,
    UNMATCHED_PRICE_ROWS_SQL,
    distinct_unmatched_symbols,
    latest_per_key,
    master_symbols,
    price_field_failures,
    typed_price_columns,
    union_all,
)
from pricelake.operators.stats import trailing_price_stats_sql
from pricelake.plans.securities import LOAD_SECURITIES_SQL, repeated_keys, upsert
from pricelake.sources import store
from pricelake.sources.tables import spread_small_input
from pricelake.specs import PRICE_KEY, PRICE_NAMES, PRICE_SCHEMA, PRICE_STAGED_NAMES

LOAD_OUTPUTS = ("history", "quarantine", "unmatched", "unmatched_symbols")


def symbol_holders(master: DataFrame, symbol_history: DataFrame | None = None) -> DataFrame:
    """(permaticker, _symbol, _spans): the securities that each symbol stands for.

    With ``symbol_history``, a symbol that no master security has stands for the
    master securities that held it earlier, each within the dates in ``_spans``.
    """
    current = master_symbols(master).withColumn("_spans", F.lit(None).cast("array<struct<start: date, end: date>>"))
    if symbol_history is None:
        return current
    spans = symbol_history.select("permaticker", symbol_key("ticker").alias(SYMBOL), F.struct(F.col("start_date").alias("start"), F.col("end_date").alias("end")).alias("span"))
    earlier = (spans.join(current, SYMBOL, "left_anti").join(master.select("permaticker"), "permaticker", "left_semi")
               .groupBy("permaticker", SYMBOL).agg(F.collect_set("span").alias("_spans")))
    return current.unionByName(earlier.select(*current.columns))


def classify_staged_prices(
    staged: DataFrame, master: DataFrame, symbol_history: DataFrame | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every staged row once per matching master security, or once with a NULL
    permaticker when no security holds its symbol, with ``failed_fields``.

    One left join to the securities' symbols classifies all rows in a single
    pass: unmatched (NULL permaticker), quarantined (matched, some field
    unreadable or no date) and load-ready (matched, all fields readable).
    ``keep`` names further columns of the staged rows to carry along.
    """
    prices = spread_small_input(staged).select(*PRICE_STAGED_NAMES, *keep, symbol_key("ticker").alias(SYMBOL))
    holders = symbol_holders(master, symbol_history)
    if symbol_history is None:
        joined = prices.join(holders, SYMBOL, "left")
    else:
        day = parse_date(prices["date"])
        held = F.exists(holders["_spans"], lambda s: (s["start"] <= day) & (s["end"].isNull() | (day <= s["end"])))
        joined = prices.join(holders, (prices[SYMBOL] == holders[SYMBOL]) & (holders["_spans"].isNull() | held), "left")
    joined = joined.select("permaticker", *PRICE_STAGED_NAMES, *keep)
    return joined.withColumn("failed_fields", price_field_failures(joined, require_date=True))


def load_ready_deliveries(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All matched and readable rows, typed; one for each delivery of a bar."""
    return classified.where(F.col("permaticker").isNotNull() & (F.size("failed_fields") == 0)).select(*typed_price_columns(), *keep)


def frames_from_classified(classified: DataFrame) -> dict[str, DataFrame]:
    matched = F.col("permaticker").isNotNull()
    unmatched = classified.where(~matched).select(*PRICE_STAGED_NAMES)
    bad = classified.where(matched & (F.size("failed_fields") > 0))
    return {
        "history": latest_per_key(load_ready_deliveries(classified)),
        "quarantine": bad.select("permaticker", *PRICE_STAGED_NAMES, F.array_join("failed_fields", ",").alias("failed_fields")),
        "unmatched": unmatched,
        "unmatched_symbols": distinct_unmatched_symbols(unmatched),
    }


def price_load_frames(staged: DataFrame, master: DataFrame) -> dict[str, DataFrame]:
    """The four outputs of a price load, as lazy plans.

    history: one typed row per (permaticker, date), the latest delivery.
    quarantine: resolved rows with unreadable fields or no date, naming them.
    unmatched: staged rows whose symbol no master security holds.
    unmatched_symbols: those symbols, once each.
    """
    return frames_from_classified(classify_staged_prices(staged, master))


def load_ready_prices(staged: DataFrame, master: DataFrame) -> DataFrame:
    """The history rows a price load would write, without writing them."""
    return price_load_frames(staged, master)["history"]


@dataclass
class PriceLoad:
    history: DataFrame
    quarantine: DataFrame
    unmatched: DataFrame
    unmatched_symbols: DataFrame
    attempt: str


def load_prices(
    staged: DataFrame, master: DataFrame, root: str, symbol_history: DataFrame | None = None, whole_tables: bool = False
) -> PriceLoad:
    """Resolve, type and reduce staged prices; write history and side outputs.

    With ``symbol_history``, bars under a symbol that the master no longer has
    go to the securities that held it on their date. ``whole_tables`` says
    that the inputs are all rows of their files, which saves reading them once
    more to name the run. The key check runs on the written history before
    the run is committed.
    """
    spark = staged.sparkSession
    inputs = [staged, master] if symbol_history is None else [staged, master, symbol_history]
    run_root = f"{root}/runs/run-{store.inputs_fingerprint(*inputs, whole_tables=whole_tables)}"
    attempt = store.committed_attempt(spark, run_root)
    if attempt is None:
        attempt = store.new_attempt(run_root)
        # Classify once and keep the result on the executors (spilling to
        # disk) for the four writes; lost blocks are recomputed from lineage.
        classified = classify_staged_prices(staged, master, symbol_history).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, df in frames_from_classified(classified).items():
                df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
        finally:
            classified.unpersist()
        bad = repeated_keys(spark.read.parquet(f"{attempt}/history"), list(PRICE_KEY))
        if not bad.isEmpty():
            raise store.ConstraintViolation(f"history keys repeat: {bad.limit(5).collect()}")
        attempt = store.commit_attempt(spark, run_root, attempt, list(LOAD_OUTPUTS))
    read = lambda name, schema=None: (spark.read.schema(schema) if schema else spark.read).parquet(f"{attempt}/{name}")
    return PriceLoad(
        history=read("history", PRICE_SCHEMA),
        quarantine=read("quarantine"),
        unmatched=read("unmatched"),
        unmatched_symbols=read("unmatched_symbols"),
        attempt=attempt,
    )


def deliveries_by_symbol(staged: DataFrame) -> DataFrame:
    """Readable staged rows, typed, with the symbol they came under and no permaticker yet; one for each delivery."""
    rows = spread_small_input(staged).withColumn("permaticker", F.lit(None).cast("bigint"))
    readable = rows.where(F.size(price_field_failures(rows, require_date=True)) == 0)
    return readable.select(symbol_key("ticker").alias(SYMBOL), *typed_price_columns()).where(F.col(SYMBOL).isNotNull())


def mark_wrong_holders(history: DataFrame, master: DataFrame) -> DataFrame:
    """The history with ``misplaced``: whether a bar came through a shared symbol on a date its security didn't trade.

    Securities that share a symbol traded from their first to their last price
    date, or still do unless delisted; an unknown date is no limit. Only these
    few securities are joined to the history.
    """
    ends = F.when(F.col("isdelisted") == "Y", F.col("lastpricedate"))
    listed = master.select("permaticker", symbol_key("ticker").alias(SYMBOL), F.col("firstpricedate").alias("_first"), ends.alias("_last")).where(F.col(SYMBOL).isNotNull())
    sharing = listed.withColumn("_holders", F.count("*").over(Window.partitionBy(SYMBOL))).where("_holders > 1").drop(SYMBOL, "_holders")
    outside = F.coalesce(F.col("date") < F.col("_first"), F.lit(False)) | F.coalesce(F.col("date") > F.col("_last"), F.lit(False))
    return history.join(sharing, "permaticker", "left").select(*PRICE_NAMES, outside.alias("misplaced"))


def repair_reused_symbols(history: DataFrame, master: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the history without the bars that a shared symbol gave to the wrong security, and those bars beside it.

    Both are whole files of stored tables. Restartable like ``load_prices``:
    a finished repair of the same inputs is read, not repeated.
    """
    spark = history.sparkSession
    run_root = f"{root}/runs/run-{store.inputs_fingerprint(history, master, whole_tables=True)}"
    attempt = store.committed_attempt(spark, run_root)
    if attempt is None:
        attempt = store.new_attempt(run_root)
        marked = mark_wrong_holders(history, master)
        for name, misplaced in (("history", False), ("removed", True)):
            marked.where(F.col("misplaced") == misplaced).drop("misplaced").write.parquet(f"{attempt}/{name}")
        attempt = store.commit_attempt(spark, run_root, attempt, ["history", "removed"])
    return tuple(spark.read.schema(PRICE_SCHEMA).parquet(f"{attempt}/{name}") for name in ("history", "removed"))


def merge_into_history(
    rows: DataFrame,
    root: str,
    combine,
    initial: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Merge typed rows into the year-partitioned history at ``root``.

    Only the calendar years the rows touch are rewritten; the keys of the
    rewritten years are checked before the new version is published. A
    daily delta, which touches the current year and a few late corrections,
    therefore rewrites a few years instead of the whole history. ``keep``
    names further columns of the rows that ``combine`` needs.
    """
    spark = rows.sparkSession
    paths = store.merge_partitions(
        rows.select(*PRICE_NAMES, *keep), root, "year", F.year("date"), combine,
        check=lambda df: repeated_keys(df, list(PRICE_KEY)),
        initial=None if initial is None else initial.select(*PRICE_NAMES),
    )
    return spark.read.schema(PRICE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], PRICE_SCHEMA)


def merge_price_delta(source: DataFrame, target: DataFrame, root: str) -> DataFrame:
    """Upsert load-ready rows into the history on (permaticker, date) and publish it.

    Source rows replace stored rows with their key, new keys are inserted and
    nothing is deleted. The stored history at ``root`` is the target; when it
    has no version yet, ``target`` seeds it.
    """
    return merge_into_history(
        source, root, lambda stored, rows: upsert(stored, rows, list(PRICE_KEY)), initial=target
    )


def colliding_keys(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch keys the target already holds."""
    keys = list(PRICE_KEY)
    return batch.select(*keys).join(target.select(*keys), keys, "left_semi")


def append_prices_checked(batch: DataFrame, target: DataFrame, root: str) -> DataFrame:
    """Append ``batch`` to the year-partitioned history at ``root`` only if no
    key collides; return the colliding keys (empty when the batch was appended).

    ``target`` seeds the table when it has no version yet. Collisions are
    checked against the stored rows of the years the batch touches only, and
    an append publishes the current folders plus the batch's new year
    folders, so it writes only the batch.
    """
    spark = batch.sparkSession
    year = F.year("date")
    rows = batch.select(*PRICE_NAMES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = store.newest_version(spark, root)
        current = store.current_segments(spark, root)
        if not current:
            current = store.write_partitions(target.select(*PRICE_NAMES), root, "year", year)
            base = store.publish(spark, root, current, base)
        years = [r[0] for r in rows.select(year.alias("_y")).distinct().collect()]
        touched = store.partition_segments(current, "year", years) + [s for s in current if "/year=" not in s]
        stored = spark.read.schema(PRICE_SCHEMA).parquet(*touched) if touched else spark.createDataFrame([], PRICE_SCHEMA)
        collisions = colliding_keys(rows, stored)
        if collisions.isEmpty():
            added = store.write_partitions(rows, root, "year", year)
            store.publish(spark, root, current + added, base)
            return collisions
        return spark.read.parquet(*store.write_checked_version(collisions, f"{root}_rejected_keys"))
    finally:
        rows.unpersist()


def price_restatements(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored bars whose close or adjusted close the new rows restate."""
    old = stored.select(
        *PRICE_KEY, F.col("close_price").alias("old_close"), F.col("close_price_adjusted").alias("old_adjusted")
    )
    new = new_rows.select(
        *PRICE_KEY, F.col("close_price").alias("new_close"), F.col("close_price_adjusted").alias("new_adjusted")
    )
    return (
        old.join(new, list(PRICE_KEY), "inner")
        .where(
            ~F.col("old_close").eqNullSafe(F.col("new_close"))
            | ~F.col("old_adjusted").eqNullSafe(F.col("new_adjusted"))
        )
        .select(*PRICE_KEY, "old_close", "new_close", "old_adjusted", "new_adjusted")
    )


def load_counts(staged: DataFrame, resolved: DataFrame, load: PriceLoad) -> DataFrame:
    """One row of reconciliation counts for a price load."""
    parts = {
        "staged": staged,
        "matched": resolved,
        "unmatched": load.unmatched,
        "unmatched_symbols": load.unmatched_symbols,
        "quarantined": load.quarantine,
        "written": load.history,
    }
    counts = union_all([
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("metric"), "n")
        for name, df in parts.items()
    ])
    return counts.agg(*(F.max(F.when(F.col("metric") == name, F.col("n"))).alias(name) for name in parts))


#: Buckets of a clustered history. A table keeps its number for life, so joins with it stay free of shuffles.
HISTORY_BUCKETS = 64


def cluster_price_history(history: DataFrame, root: str, buckets: int, table: str) -> DataFrame:
    """Rewrite the history split by year, bucketed by permaticker and sorted by
    (permaticker, date) within each file, and register it as ``table``.

    Rows are dealt to tasks by year and by the hash that the writer buckets
    by, so each bucket of a year is one file, and as many tasks write as the
    session shuffles into. Later joins and aggregations on permaticker read
    the buckets without a shuffle.
    """
    spark = history.sparkSession
    rows = history.select(*PRICE_NAMES, F.year("date").alias("year")).repartition("year", F.pmod(F.hash("permaticker"), F.lit(buckets)))

    def configure(writer):
        return (
            writer.partitionBy("year")
            .bucketBy(buckets, "permaticker")
            .sortBy("permaticker", "date")
        )

    segment, fresh = f"{root}/seg-{uuid.uuid4().hex[:16]}", f"{table}_{uuid.uuid4().hex[:8]}"
    configure(rows.write.mode("errorifexists").format("parquet")).option("path", segment).saveAsTable(fresh)
    # The earlier table stays until the new one is complete.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    store.publish(spark, root, [segment])
    return spark.table(table).select(*PRICE_NAMES, F.col("year").cast("int").alias("year"))


def restate_permaticker_not_null(history: DataFrame, root: str) -> DataFrame:
    """Rewrite the history with permaticker required and within the 32-bit range.

    Every stored row is checked first; any violation raises and publishes
    nothing, so the old version stays current.
    """
    pk = F.col("permaticker")
    bad = history.where(pk.isNull() | (pk < INT32_MIN) | (pk > INT32_MAX))
    if not bad.isEmpty():
        raise store.ConstraintViolation(
            f"permaticker is NULL or outside the 32-bit range: {bad.select('permaticker', 'date').limit(5).collect()}"
        )
    paths = store.write_checked_version(
        history.select(*PRICE_NAMES), root,
        check=lambda df: df.where(F.col("permaticker").isNull()),
    )
    stored = history.sparkSession.read.schema(PRICE_SCHEMA).parquet(*paths)
    # The written version was checked to hold no NULL permaticker, so the
    # coalesce never fires; it declares the column non-nullable to readers.
    return stored.select(
        F.coalesce(pk, F.lit(0).cast("bigint")).alias("permaticker"), *PRICE_NAMES[1:]
    )


# ------------------------------------------------------------- results as SQL


_NUMBERS = {"open": "open_price", "high": "high_price", "low": "low_price", "close": "close_price", "volume": "volume",
            "closeadj": "close_price_adjusted", "closeunadj": "close_price_unadjusted"}


def _deliveries_sql(resolved: str) -> str:
    """SQL for the typed rows of a price load, one for each delivery."""
    numbers = ", ".join(f"{_sql.parse_number('r.' + s)} AS {n}" for s, n in _NUMBERS.items())
    bad = " OR ".join(
        [f"{_sql.parse_date('r.date')} IS NULL", _sql.fails("r.lastupdated", _sql.parse_timestamp("r.lastupdated"))]
        + [_sql.fails("r." + s, _sql.parse_number("r." + s)) for s in _NUMBERS]
    )
    return f"""
    SELECT CAST(r.permaticker AS BIGINT) AS permaticker, {_sql.parse_date('r.date')} AS date, {numbers},
           {_sql.parse_timestamp('r.lastupdated')} AS lastupdated
    FROM ({resolved}) r WHERE NOT ({bad})"""


def _load_ready_sql(master: str = "security_master", resolved: str = RESOLVE_PRICE_SYMBOLS_SQL) -> str:
    """SQL for load_prices' history: resolve, type, drop bad rows, newest per key."""
    names = tuple(_NUMBERS.values())
    order = ", ".join(f"{n} DESC NULLS LAST" for n in ("lastupdated",) + names)
    return f"""
SELECT permaticker, date, {", ".join(names)}, lastupdated FROM (
  SELECT *, row_number() OVER (PARTITION BY permaticker, date ORDER BY {order}) AS _rn
  FROM ({_deliveries_sql(resolved.replace("security_master m", f"{master} m"))}) t) ranked
WHERE _rn = 1
"""


LOAD_PRICES_SQL = _load_ready_sql()

_PLACED_BY_HISTORY_SQL = f"""
{RESOLVE_PRICE_SYMBOLS_SQL}
UNION ALL
SELECT m.permaticker, u.* FROM ({UNMATCHED_PRICE_ROWS_SQL}) u JOIN security_master m ON EXISTS (
  SELECT 1 FROM symbol_history h WHERE h.permaticker = m.permaticker AND {_sql.symbol_key("h.ticker")} = {_sql.symbol_key("u.ticker")}
  AND h.start_date <= {_sql.parse_date("u.date")} AND coalesce(h.end_date, DATE '9999-12-31') >= {_sql.parse_date("u.date")})
"""

LOAD_PRICES_WITH_SYMBOL_HISTORY_SQL = _load_ready_sql(resolved=_PLACED_BY_HISTORY_SQL)

PRICE_BAR_VERSIONS_SQL = f"""
WITH d AS (SELECT * FROM ({_deliveries_sql(RESOLVE_PRICE_SYMBOLS_SQL)}) t WHERE lastupdated IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY permaticker, date, lastupdated ORDER BY {", ".join(f"{n} DESC NULLS LAST" for n in _NUMBERS.values())}) AS n FROM d)
SELECT permaticker, date, lastupdated AS known_from, lead(lastupdated) OVER (PARTITION BY permaticker, date ORDER BY lastupdated) AS known_to, {", ".join(_NUMBERS.values())}
FROM r WHERE n = 1
"""

PRICE_SETTLING_TIMES_SQL = f"""
WITH v AS ({PRICE_BAR_VERSIONS_SQL}),
newest AS (SELECT * FROM v WHERE known_to IS NULL),
other AS (SELECT v.permaticker, v.date, max(v.known_from) AS t FROM v JOIN newest n ON n.permaticker = v.permaticker AND n.date = v.date
          WHERE v.close_price IS DISTINCT FROM n.close_price GROUP BY ALL),
settled AS (SELECT v.permaticker, v.date, min(v.known_from) AS t FROM v LEFT JOIN other o ON o.permaticker = v.permaticker AND o.date = v.date
            WHERE o.t IS NULL OR v.known_from > o.t GROUP BY ALL),
d AS (SELECT CAST(CAST(t AS DATE) - date AS INTEGER) AS days, count(*) AS bars FROM settled GROUP BY ALL)
SELECT days, bars, (SELECT sum(e.bars) FROM d e WHERE e.days <= d.days) / (SELECT sum(bars) FROM d) AS settled_share FROM d
"""

REPAIR_REUSED_SYMBOL_HISTORY_SQL = f"""
SELECT h.* FROM ({LOAD_PRICES_SQL}) h JOIN security_master m ON m.permaticker = h.permaticker
WHERE NOT EXISTS (SELECT 1 FROM security_master o WHERE o.permaticker <> m.permaticker AND {_sql.symbol_key("o.ticker")} = {_sql.symbol_key("m.ticker")})
   OR (h.date >= m.firstpricedate AND (m.isdelisted <> 'Y' OR h.date <= m.lastpricedate))
"""

# Symbols are numbered to stand in for the securities, which each version names anew.
REPORTS_AS_KNOWN_SQL = f"""
WITH s AS (SELECT {_sql.symbol_key("ticker")} AS symbol, row_number() OVER () AS id FROM stg_prices GROUP BY 1),
d AS (SELECT * FROM ({_deliveries_sql(f"SELECT s.id AS permaticker, p.* FROM stg_prices p JOIN s ON s.symbol = {_sql.symbol_key('p.ticker')}")}) t),
m AS (SELECT v.published, v.permaticker, v.ticker, v.name, s.id FROM master_versions v JOIN s ON s.symbol = {_sql.symbol_key("v.ticker")}),
k AS (SELECT m.*, d.date, d.close_price_adjusted AS price,
             row_number() OVER (PARTITION BY m.published, m.permaticker, d.date ORDER BY d.lastupdated DESC, {", ".join(f"d.{n} DESC NULLS LAST" for n in _NUMBERS.values())}) AS n
      FROM m JOIN d ON d.permaticker = m.id AND d.lastupdated <= m.published
      AND d.date BETWEEN CAST(m.published AS DATE) - INTERVAL 1 YEAR AND CAST(m.published AS DATE))
SELECT published, permaticker, ticker, name, arg_max_null(price, date) AS close_price_adjusted, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, CAST(count(*) AS INTEGER) AS price_count,
       CASE WHEN count(*) < 250 THEN 'WARNING: Less that a year of data is available' ELSE '' END AS "Comment"
FROM k WHERE n = 1 GROUP BY published, permaticker, ticker, name
"""

MERGE_PRICE_DELTA_SQL = f"""
WITH src AS ({LOAD_PRICES_SQL})
SELECT * FROM src
UNION ALL
SELECT h.* FROM price_history h WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.permaticker = h.permaticker AND src.date = h.date)
"""

APPEND_PRICES_CHECKED_SQL = f"""
SELECT b.permaticker, b.date FROM ({LOAD_PRICES_SQL}) b
WHERE EXISTS (SELECT 1 FROM price_history h WHERE h.permaticker = b.permaticker AND h.date = b.date)
"""

PRICE_RESTATEMENTS_SQL = f"""
SELECT h.permaticker, h.date, h.close_price AS old_close, n.close_price AS new_close,
       h.close_price_adjusted AS old_adjusted, n.close_price_adjusted AS new_adjusted
FROM price_history h JOIN ({LOAD_PRICES_SQL}) n ON n.permaticker = h.permaticker AND n.date = h.date
WHERE h.close_price IS DISTINCT FROM n.close_price OR h.close_price_adjusted IS DISTINCT FROM n.close_price_adjusted
"""

PRICE_LOAD_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM stg_prices) AS staged,
       (SELECT count(*) FROM ({RESOLVE_PRICE_SYMBOLS_SQL}) r) AS matched,
       (SELECT count(*) FROM ({UNMATCHED_PRICE_ROWS_SQL}) u) AS unmatched,
       (SELECT count(DISTINCT {_sql.symbol_key('ticker')}) + max(CASE WHEN ticker IS NULL THEN 1 ELSE 0 END)
          FROM ({UNMATCHED_PRICE_ROWS_SQL}) u) AS unmatched_symbols,
       (SELECT count(*) FROM ({RESOLVE_PRICE_SYMBOLS_SQL}) r WHERE
          {_sql.parse_date('r.date')} IS NULL
          OR {_sql.fails('r.lastupdated', _sql.parse_timestamp('r.lastupdated'))}
          OR {" OR ".join(_sql.fails('r.' + s, _sql.parse_number('r.' + s)) for s in ("open", "high", "low", "close", "volume", "closeadj", "closeunadj"))}
       ) AS quarantined,
       (SELECT count(*) FROM ({LOAD_PRICES_SQL}) w) AS written
"""

CLUSTER_PRICE_HISTORY_SQL = "SELECT *, CAST(year(date) AS INTEGER) AS year FROM price_history"

RESTATE_PERMATICKER_NOT_NULL_SQL = "SELECT * FROM price_history"

# The report from staged feeds: load the master, load prices against it, report.
TRAILING_STATS_FROM_STAGING_SQL = f"""
WITH loaded_master AS ({LOAD_SECURITIES_SQL}),
loaded_history AS ({_load_ready_sql("loaded_master")})
SELECT * FROM ({trailing_price_stats_sql("2025-06-30", "loaded_history", "loaded_master")}) report
"""

# The streamed report ends equal to the report over the loaded prices.
STREAM_TRAILING_STATS_SQL = f"""
WITH loaded_history AS ({LOAD_PRICES_SQL})
SELECT * FROM ({trailing_price_stats_sql("2025-06-30", "loaded_history", "security_master")}) report
"""
