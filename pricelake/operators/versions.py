"""What was known when: tables of every state that a master row or a price bar went through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import symbol_key
from pricelake.operators.conform import SYMBOL
from pricelake.operators.stats import comment, period_aggregates
from pricelake.specs import MASTER_NAMES, PRICE_KEY, PRICE_NAMES

BAR_VALUES = tuple(n for n in PRICE_NAMES if n not in (*PRICE_KEY, "lastupdated"))


def master_history_versions(versions: DataFrame) -> DataFrame:
    """One row per security and unbroken run of master versions that hold it unchanged.

    ``versions`` has the 28 master columns and ``published``; all rows of one
    published time form a complete version. ``valid_from`` is the run's first
    version and ``valid_to`` the version right after its last, in which the
    security changed or is missing; NULL while it still holds. Text is
    compared exactly and NULL equals NULL.

    The versions themselves are numbered once (a row for each, however many
    securities there are); each security's rows then compare with their
    predecessor in one window.
    """
    times = versions.agg(F.sort_array(F.collect_set("published")).alias("times"))
    numbered = times.select("times", F.posexplode("times").alias("number", "published"))
    numbered = numbered.select("published", "number", F.get("times", F.col("number") + 1).alias("next"))
    state = F.struct(*MASTER_NAMES)
    rows = versions.select("published", F.col("permaticker").alias("_key"), state.alias("state")).join(numbered, "published")
    by_time = Window.partitionBy("_key").orderBy("number")
    follows = (F.lag("number").over(by_time) == F.col("number") - 1) & F.lag("state").over(by_time).eqNullSafe(F.col("state"))
    runs = rows.withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_time))
    runs = runs.groupBy("_key", "run").agg(
        F.min_by("state", "number").alias("state"), F.min("published").alias("valid_from"), F.max_by("next", "number").alias("valid_to")
    )
    return runs.select("state.*", "valid_from", "valid_to")


def price_bar_versions(typed: DataFrame, keys: tuple[str, ...] = PRICE_KEY) -> DataFrame:
    """Every delivered state of each bar, with the time from and to which it was the newest one known.

    ``typed`` has load-ready price rows, one for each delivery; ``keys`` name a bar. Rows without
    a delivery time are left out. Repeats of one delivery count once; of
    differing rows with the same key and time, the one with the highest values
    stays, whatever order they arrive in.
    """
    delivered = typed.where(F.col("lastupdated").isNotNull())
    # A grouped max reduces repeats before the shuffle.
    states = delivered.groupBy(*keys, F.col("lastupdated").alias("known_from")).agg(F.max(F.struct(*BAR_VALUES)).alias("bar"))
    following = F.lead("known_from").over(Window.partitionBy(*keys).orderBy("known_from"))
    return states.select(*keys, "known_from", following.alias("known_to"), "bar.*")


def price_settling_times(bars: DataFrame) -> DataFrame:
    """How many days after its date a bar's close stopped changing: bars, and share of bars so far, for each number of days.

    ``bars`` is the output of ``price_bar_versions``. A bar settles with the
    last delivery that changed its close (the first one, if none did); NULL
    equals NULL. Bars are compared and reduced in the partitions that their
    versions already lie in.
    """
    close = F.struct("close_price")
    kept = F.lag(close).over(Window.partitionBy(*PRICE_KEY).orderBy("known_from")).eqNullSafe(close)
    settled = bars.select(*PRICE_KEY, F.when(~kept, F.col("known_from")).alias("changed")).groupBy(*PRICE_KEY).agg(F.max("changed").alias("settled"))
    days = settled.groupBy(F.date_diff(F.to_date("settled"), "date").alias("days")).agg(F.count("*").alias("bars"))
    # One row is left for each number of days, so a single partition can hold them.
    everything = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return days.select("days", "bars", (F.sum("bars").over(Window.orderBy("days")) / F.sum("bars").over(everything)).alias("settled_share"))


def reports_as_known(deliveries: DataFrame, versions: DataFrame) -> DataFrame:
    """The trailing-year report of every master version, from the bars delivered by the time it was published.

    ``deliveries`` has typed price rows and the symbol each was staged under;
    rows without a delivery time are left out. ``versions`` has the master
    columns and ``published``; all rows of one published time form a version.

    At any moment one state of a bar is the newest known, so each state goes
    to the versions published while it held and within a year of its date.
    Statistics are taken by version and symbol, with partial sums before the
    shuffle, and only then joined with the securities that had the symbol.
    """
    bars = price_bar_versions(deliveries, (SYMBOL, "date"))
    # One array of published times, however many securities the versions hold.
    times = versions.agg(F.sort_array(F.collect_set("published")).alias("times"))

    def reports(published):
        day = F.to_date(published)
        known = (F.col("known_from") <= published) & (F.col("known_to").isNull() | (published < F.col("known_to")))
        return known & (F.col("date") <= day) & (F.col("date") >= F.add_months(day, -12))

    rows = bars.join(F.broadcast(times)).select(SYMBOL, "date", "close_price_adjusted", F.explode(F.filter("times", reports)).alias("published"))
    found = period_aggregates(rows, ["published", SYMBOL])
    names = versions.select("published", "permaticker", "ticker", "name", symbol_key("ticker").alias(SYMBOL))
    return found.join(names, ["published", SYMBOL]).select(
        "published", "permaticker", "ticker", "name", "close_price_adjusted", "avg_price", "min_price", "max_price", "price_count",
        comment(F.col("price_count")).alias("Comment"))


# ------------------------------------------------------------- results as SQL

_MASTER = ", ".join(f'"{n}"' for n in MASTER_NAMES)

MASTER_HISTORY_VERSIONS_SQL = f"""
WITH t AS (SELECT published, row_number() OVER (ORDER BY published) AS n, lead(published) OVER (ORDER BY published) AS next
           FROM (SELECT DISTINCT published FROM master_versions) d),
r AS (SELECT m.*, t.n, t.next,
             dense_rank() OVER (PARTITION BY {_MASTER} ORDER BY t.n) AS place
      FROM master_versions m JOIN t ON t.published = m.published)
SELECT {_MASTER}, min(published) AS valid_from,
       CASE WHEN bool_or(next IS NULL) THEN NULL ELSE max(next) END AS valid_to
FROM r GROUP BY {_MASTER}, n - place
"""
