"""Named jobs over a dataset folder.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` and returns a DataFrame; jobs that write
tables keep them under the session's shared folder (``spark.checkpoint.dir``).
Parameters such as report dates are keyword arguments with documented
defaults.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import approx, comovement, conform, matching, outliers, quality, returns, stats, symbols, versions
from pricelake.plans import daily as daily_plans
from pricelake.plans import ingest as ingest_plans
from pricelake.plans import named_tables
from pricelake.plans import prices as price_plans
from pricelake.plans import securities as security_plans
from pricelake.sources import feeds, store
from pricelake.sources.tables import TABLE_NAMES, read_table, table_path
from pricelake.streaming import prices as price_streams
from pricelake.streaming import securities as security_streams
from pricelake.specs import MASTER_SCHEMA

# Default report date for the trailing-year report and its variants.
REPORT_DATE = "2024-12-31"
# Default report date when the report is built from staged feeds.
STAGED_REPORT_DATE = "2025-06-30"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------------ typing


def resolve_price_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged price rows paired with the id of every master security holding the symbol."""
    return conform.resolve_symbols(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))


def distinct_unmatched_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged price symbol unknown to the master, once."""
    unmatched = conform.unmatched_prices(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))
    return conform.distinct_unmatched_symbols(unmatched)


def conform_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged master typed as declared; unreadable rows left out."""
    return conform.conform_securities(_t(spark, tables_dir, "stg_tickers"))


def conform_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved staged prices typed to the history's columns; unreadable rows left out."""
    return conform.conform_prices(resolve_price_symbols(spark, tables_dir))


def conform_prices_legacy_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As conform_prices, but blank numbers read as 0 and blank dates as 1900-01-01."""
    return conform.conform_prices(resolve_price_symbols(spark, tables_dir), blank="zero")


# ------------------------------------------------------------------ audits


def non_numeric_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged master ids failing the loose numeric test."""
    return quality.non_numeric_ids(_t(spark, tables_dir, "stg_tickers"))


def duplicate_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols staged more than once in the master feed."""
    return quality.duplicate_symbols(_t(spark, tables_dir, "stg_tickers"))


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id texts staged more than once in the master feed."""
    return quality.duplicate_ids(_t(spark, tables_dir, "stg_tickers"))


def audit_staged_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staged-master audits in one table."""
    return quality.audit_staged_securities(_t(spark, tables_dir, "stg_tickers"))


def master_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged master id and date fields that cannot be typed."""
    return quality.master_parse_errors(_t(spark, tables_dir, "stg_tickers"))


def truncated_master_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged master values longer than their declared width."""
    return quality.truncated_master_values(_t(spark, tables_dir, "stg_tickers"))


def master_not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed master rows leaving a required column NULL."""
    return quality.master_not_null_violations(_t(spark, tables_dir, "stg_tickers"))


def master_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ids held by more than one staged master row."""
    return quality.master_key_violations(_t(spark, tables_dir, "stg_tickers"))


def price_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged price fields that cannot be typed."""
    return quality.price_parse_errors(_t(spark, tables_dir, "stg_prices"))


def price_not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched staged price rows without a date."""
    return quality.price_not_null_violations(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))


def price_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security-date keys a typed price batch would store more than once."""
    return quality.price_key_violations(conform_prices(spark, tables_dir))


def exact_duplicate_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged price rows delivered more than once byte for byte."""
    return quality.exact_duplicate_price_rows(_t(spark, tables_dir, "stg_prices"))


def unmatched_symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unknown staged symbol: row count and date range."""
    unmatched = conform.unmatched_prices(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))
    return quality.unmatched_symbol_summary(unmatched)


def reused_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master symbols held by more than one security."""
    return quality.reused_symbols(_t(spark, tables_dir, "security_master"))


def shared_symbol_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra rows the symbol join makes for shared symbols."""
    return quality.shared_symbol_fanout(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))


def orphan_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored price rows whose security is missing from the master."""
    return quality.orphan_prices(_t(spark, tables_dir, "price_history"), _t(spark, tables_dir, "security_master"))


def validate_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every constraint violation of the stored price history."""
    return quality.validate_price_history(_t(spark, tables_dir, "price_history"), _t(spark, tables_dir, "security_master"))


def price_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against stored first and last price dates per security."""
    return quality.price_coverage_check(_t(spark, tables_dir, "security_master"), _t(spark, tables_dir, "price_history"))


def price_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market dates inside each security's stored range with no stored bar."""
    return quality.price_history_gaps(_t(spark, tables_dir, "price_history"))


def bar_consistency_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars with a non-positive price, low above high, open or close outside the range, or negative volume."""
    return quality.bar_consistency_violations(_t(spark, tables_dir, "price_history"))


def repeated_bar_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive stored bars that repeat the bar before them, as a stale feed leaves."""
    return quality.repeated_bar_runs(_t(spark, tables_dir, "price_history"))


def adjustment_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring stored bars whose dividend factor falls or whose split factor changes."""
    return quality.adjustment_breaks(_t(spark, tables_dir, "price_history"))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count of each input table."""
    return quality.row_counts({name: _t(spark, tables_dir, name) for name in TABLE_NAMES})


# ------------------------------------------------------------------ reports


def trailing_price_stats(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Trailing-year latest, mean, lowest and highest adjusted close per security."""
    return stats.trailing_price_stats(_t(spark, tables_dir, "price_history"), _t(spark, tables_dir, "security_master"), as_of)


def period_stats_per_row(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Each trailing-year history row with its rank and its security's period statistics."""
    return stats.period_stats_per_row(_t(spark, tables_dir, "price_history"), as_of)


def latest_price_per_security(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-28") -> DataFrame:
    """Each security's newest stored row on or before a date."""
    return stats.latest_price_per_security(_t(spark, tables_dir, "price_history"), as_of)


def prices_in_period(
    spark: SparkSession, tables_dir: str, start: str = "2023-07-01", end: str = "2024-06-30"
) -> DataFrame:
    """Stored price rows dated within a range, both ends included."""
    return stats.prices_in_period(_t(spark, tables_dir, "price_history"), start, end)


def history_with_security(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored price rows with their security's current symbol and name."""
    return stats.history_with_security(_t(spark, tables_dir, "price_history"), _t(spark, tables_dir, "security_master"))


def trailing_stats_month_ends(
    spark: SparkSession, tables_dir: str, first_month: str = "2017-01", last_month: str = "2024-12"
) -> DataFrame:
    """The trailing-year report for every month end in a range."""
    return stats.trailing_stats_month_ends(
        _t(spark, tables_dir, "price_history"), _t(spark, tables_dir, "security_master"), first_month, last_month
    )


def running_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row's trailing calendar-year statistics ending on its own date."""
    return stats.running_year_stats(_t(spark, tables_dir, "price_history"))


# ------------------------------------------------------------------ loads


def _root(spark: SparkSession, tables_dir: str, job: str) -> str:
    return store.job_root(spark, tables_dir, job)


def _kept_for(spark: SparkSession, tables_dir: str, job: str, *tables: str) -> str:
    """A job's folder for tables that carry on from these inputs; replaced inputs get a new one."""
    return f"{_root(spark, tables_dir, job)}/of-{store.inputs_fingerprint(*(_t(spark, tables_dir, name) for name in tables), whole_tables=True)}"


def _streamed(spark: SparkSession, tables_dir: str, name: str) -> dict:
    """Where a file stream finds a table that is one file or a folder of files."""
    path = table_path(tables_dir, name)
    return {"folder": path} if store.is_folder(spark, path) else {"folder": tables_dir, "file_glob": f"{name}.parquet"}


def unmatched_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged price rows with an unknown symbol, kept as a stored result.

    The rows are written as a new version under the shared folder and
    registered as the temporary view ``unmatched_price_rows`` for later
    queries in the session.
    """
    unmatched = conform.unmatched_prices(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))
    paths = store.write_checked_version(unmatched, _root(spark, tables_dir, "unmatched_price_rows"))
    stored = spark.read.parquet(*paths)
    stored.createOrReplaceTempView("unmatched_price_rows")
    return stored


def load_securities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit, type and upsert the staged master into the stored master."""
    load = security_plans.load_securities(
        _t(spark, tables_dir, "stg_tickers"), _t(spark, tables_dir, "security_master"),
        _root(spark, tables_dir, "load_securities"),
    )
    return load.master


def upsert_security_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the typed staged master by permaticker; empty if its keys repeat."""
    source = conform.conform_securities(_t(spark, tables_dir, "stg_tickers"))
    try:
        paths = security_plans.upsert_checked(
            _t(spark, tables_dir, "security_master"), source, ["permaticker"],
            _root(spark, tables_dir, "upsert_security_master"),
        )
    except store.ConstraintViolation:
        return spark.createDataFrame([], MASTER_SCHEMA)
    return spark.read.schema(MASTER_SCHEMA).parquet(*paths)


def master_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the master load does to each key: insert, update or unchanged."""
    kept, _ = security_plans.split_security_rows(security_plans.judge_security_rows(_t(spark, tables_dir, "stg_tickers")))
    return security_plans.upsert_changes(_t(spark, tables_dir, "security_master"), kept)


def load_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve, type and reduce staged prices and write the history (restartable)."""
    load = price_plans.load_prices(
        _t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"),
        _root(spark, tables_dir, "load_prices"), whole_tables=True,
    )
    return load.history


def load_prices_with_symbol_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As load_prices, with bars under a former symbol placed through the symbol history."""
    load = price_plans.load_prices(
        _t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"),
        _root(spark, tables_dir, "load_prices_with_symbol_history"), _t(spark, tables_dir, "symbol_history"), whole_tables=True,
    )
    return load.history


def resume_price_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price load again after a stop; the committed run is reused as is.

    A stopped run left only an uncommitted attempt folder, which is ignored;
    the new attempt writes every output afresh and commits them together.
    """
    return load_prices(spark, tables_dir)


def price_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation counts of the price load."""
    staged = _t(spark, tables_dir, "stg_prices")
    master = _t(spark, tables_dir, "security_master")
    load = price_plans.load_prices(staged, master, _root(spark, tables_dir, "load_prices"), whole_tables=True)
    return price_plans.load_counts(staged, conform.resolve_symbols(staged, master), load)


def merge_price_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert load-ready staged bars into the stored history."""
    source = price_plans.load_ready_prices(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))
    return price_plans.merge_price_delta(
        source, _t(spark, tables_dir, "price_history"), _kept_for(spark, tables_dir, "merge_price_delta", "price_history", "stg_prices", "security_master")
    )


def append_prices_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the load-ready batch unless a key collides; return colliding keys.

    Run again over unchanged inputs, it finds the batch appended and returns
    no key, as it did the first time.
    """
    root = _kept_for(spark, tables_dir, "append_prices_checked", "price_history", "stg_prices", "security_master")
    batch = price_plans.load_ready_prices(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))
    if store.newest_version(spark, root) > 1:  # the first version is the history itself
        return spark.createDataFrame([], batch.select("permaticker", "date").schema)
    return price_plans.append_prices_checked(batch, _t(spark, tables_dir, "price_history"), root)


def price_bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered state of each staged bar, with the time it was the newest known."""
    classified = price_plans.classify_staged_prices(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))
    return versions.price_bar_versions(price_plans.load_ready_deliveries(classified))


def price_settling_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after trading the closes of staged bars stop being revised."""
    return versions.price_settling_times(price_bar_versions(spark, tables_dir))


def reports_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trailing-year report of every published master version, without later deliveries."""
    return versions.reports_as_known(price_plans.deliveries_by_symbol(_t(spark, tables_dir, "stg_prices")), _t(spark, tables_dir, "master_versions"))


def repair_reused_symbol_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded history without bars that a reused symbol gave to the wrong security; those are kept beside it."""
    kept, _ = price_plans.repair_reused_symbols(
        load_prices(spark, tables_dir), _t(spark, tables_dir, "security_master"), _root(spark, tables_dir, "repair_reused_symbol_history"))
    return kept


def typed_table_create(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Publish master and history as tables TICKERS and PRICES with declared columns and keys; return what is declared.

    They go to ``database``, by default a new one.
    """
    database = database or _new_database(spark, tables_dir)
    named_tables.publish_tables(database, [
        (named_tables.TICKERS, _t(spark, tables_dir, "security_master")), (named_tables.PRICES, _t(spark, tables_dir, "price_history")),
    ])
    return named_tables.declared_columns(spark, database, ["TICKERS", "PRICES"])


def staging_create(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Append delivered files to text tables STG_PRICES and STG_TICKERS, created if absent; return how full their columns are.

    They are in ``database``, by default a new one.
    """
    database = database or _new_database(spark, tables_dir)
    names = named_tables.stage_by_name(_t(spark, tables_dir, "feed_archives"), database, _root(spark, tables_dir, "staging_create"))
    return named_tables.staged_columns(spark, database, names)


def _new_database(spark: SparkSession, tables_dir: str) -> str:
    name = f"market_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{_root(spark, tables_dir, 'databases')}/{name}'")
    return name


def price_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars whose closes the new feed restates."""
    new_rows = price_plans.load_ready_prices(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))
    return price_plans.price_restatements(_t(spark, tables_dir, "price_history"), new_rows)


def cluster_price_history(spark: SparkSession, tables_dir: str, buckets: int = price_plans.HISTORY_BUCKETS) -> DataFrame:
    """Rewrite the history by year, bucketed and sorted by security and date."""
    return price_plans.cluster_price_history(
        _t(spark, tables_dir, "price_history"), _root(spark, tables_dir, "cluster_price_history"),
        buckets, f"price_history_clustered_{store.dataset_tag(tables_dir)}",
    )


def restate_permaticker_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the history with a required 32-bit permaticker, or fail unchanged."""
    return price_plans.restate_permaticker_not_null(
        _t(spark, tables_dir, "price_history"), _root(spark, tables_dir, "restate_permaticker_not_null")
    )


def trailing_stats_from_staging(spark: SparkSession, tables_dir: str, as_of: str = STAGED_REPORT_DATE) -> DataFrame:
    """Load the master, load the prices, then report for a date."""
    masters = security_plans.load_securities(
        _t(spark, tables_dir, "stg_tickers"), _t(spark, tables_dir, "security_master"),
        _root(spark, tables_dir, "staging_chain/securities"),
    )
    load = price_plans.load_prices(
        _t(spark, tables_dir, "stg_prices"), masters.master, _root(spark, tables_dir, "staging_chain/prices")
    )
    return stats.trailing_price_stats(load.history, masters.master, as_of)


def max_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each security's deepest fall from an earlier high, with its dates and recovery."""
    return returns.max_drawdowns(_t(spark, tables_dir, "price_history"))


def year_range_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's returns by where a price lay between its year's low and high."""
    return returns.year_range_backtest(_t(spark, tables_dir, "price_history"))


def closest_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each security the ten others whose daily returns move most like its own."""
    return comovement.closest_movers(_t(spark, tables_dir, "price_history"))


def sector_monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector's mean, lowest and highest monthly return of its securities."""
    return returns.sector_monthly_returns(_t(spark, tables_dir, "price_history"), _t(spark, tables_dir, "security_master"))


def master_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each security's master rows across all published master versions, with the time each held."""
    return versions.master_history_versions(_t(spark, tables_dir, "master_versions"))


# ------------------------------------------------------------------ symbols


def identify_unmatched_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Securities whose stored bars equal those of an unmatched staged symbol."""
    unmatched = conform.unmatched_prices(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "security_master"))
    return matching.identify_unmatched_symbols(unmatched, _t(spark, tables_dir, "price_history"))


def symbol_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Securities whose staged symbol differs from the stored master's."""
    return symbols.symbol_changes(_t(spark, tables_dir, "stg_tickers"), _t(spark, tables_dir, "security_master"))


def extend_symbol_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol history extended with the master load's symbol changes, written as a new version."""
    extended = symbols.extend_symbol_history(_t(spark, tables_dir, "symbol_history"), symbol_changes(spark, tables_dir))
    paths = store.write_checked_version(extended, _root(spark, tables_dir, "symbol_history"))
    return spark.read.parquet(*paths)


def resolve_symbols_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged price rows resolved through the symbol history by date."""
    return symbols.resolve_symbols_as_of(_t(spark, tables_dir, "stg_prices"), _t(spark, tables_dir, "symbol_history"))


def symbol_history_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping symbol spans per security or per symbol."""
    return symbols.symbol_history_overlaps(_t(spark, tables_dir, "symbol_history"))


def symbol_reuse_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Securities grouped by chains of shared symbols."""
    return symbols.symbol_reuse_components(_t(spark, tables_dir, "symbol_history"), _t(spark, tables_dir, "security_master"))


# ------------------------------------------------------------------ summaries


def approx_distinct_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct staged symbols per trading date."""
    return approx.approx_distinct_symbols_per_day(_t(spark, tables_dir, "stg_prices"))


def approx_period_median_price(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Approximate trailing-year median adjusted close per security."""
    return approx.approx_period_median_price(_t(spark, tables_dir, "price_history"), as_of)


def approx_heavy_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols carrying the largest shares of staged rows."""
    return approx.heavy_symbols(_t(spark, tables_dir, "stg_prices"))


def price_outlier_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar scored for the likelihood of a bad print."""
    returns = outliers.price_returns(_t(spark, tables_dir, "price_history"))
    landed = store.write_segment(returns, _root(spark, tables_dir, "price_outlier_scoring"))
    return outliers.price_outlier_scores(spark.read.parquet(landed))


# ------------------------------------------------------------------ feeds


def _decoded(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Delivered files, or those of one feed, decoded once and landed for all that reads them."""
    files = _t(spark, tables_dir, "feed_archives")
    if target is not None:
        files = files.where(feeds.target_column(F.col("path")) == target)
    return ingest_plans.land_decoded(files, _root(spark, tables_dir, "scans"))


def zip_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every good delivered price file, zipped or plain, as exact text."""
    decoded = _decoded(spark, tables_dir, "PRICES")
    return feeds.feed_records(decoded, feeds.file_verdicts(decoded), "PRICES")


def ticker_archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every good delivered ticker file with the 28 master columns."""
    decoded = _decoded(spark, tables_dir, "TICKERS")
    return feeds.feed_records(decoded, feeds.file_verdicts(decoded), "TICKERS")


def csv_header_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file's text schema from its header."""
    return feeds.header_schemas(_decoded(spark, tables_dir))


def archive_member_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files that cannot be staged, with the first reason found."""
    verdicts = feeds.file_verdicts(_decoded(spark, tables_dir))
    return verdicts.where(F.col("reason").isNotNull()).select("path", "reason")


def ingest_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every delivered file as text by header name; one outcome row per file."""
    result = ingest_plans.ingest_feeds(_t(spark, tables_dir, "feed_archives"), _root(spark, tables_dir, "ingest_feeds"))
    return result.report.select("path", "target", "status", "records")


def staging_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every acceptable delivered price file to one text staging table."""
    return ingest_plans.staging_append(_t(spark, tables_dir, "feed_archives"), _root(spark, tables_dir, "staging_append"))


def incremental_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage only files not staged before; return the durable file log."""
    return ingest_plans.incremental_ingest(
        _t(spark, tables_dir, "feed_archives"), _root(spark, tables_dir, "incremental_feed_ingest")
    )


def daily_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply ticker deliveries to the master, then merge delivered prices into the history."""
    return daily_plans.daily_feed_load(
        _t(spark, tables_dir, "feed_archives"), _t(spark, tables_dir, "security_master"),
        _t(spark, tables_dir, "price_history"), _kept_for(spark, tables_dir, "daily_feed_load", "price_history", "security_master", "feed_archives"),
    )


def withdraw_delivery(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load all delivered files, then take one price file back, by default the newest with records; return the history.

    Each call loads anew, as a file once withdrawn stays out of later loads.
    """
    files, history = _t(spark, tables_dir, "feed_archives"), _t(spark, tables_dir, "price_history")
    root = f"{_root(spark, tables_dir, 'withdraw_delivery')}/of-{uuid.uuid4().hex[:12]}"
    loaded = daily_plans.daily_feed_load(files, _t(spark, tables_dir, "security_master"), history, root)
    path = path or daily_plans.newest_price_file(files, root)
    return loaded if path is None else daily_plans.withdraw_deliveries([path], history, root)


# ------------------------------------------------------------------ streams


def _price_ingest(spark: SparkSession, tables_dir: str, job: str, as_of: str | None = None) -> tuple:
    root = _kept_for(spark, tables_dir, job, "stg_prices", "security_master")
    ingest = price_streams.PriceIngest(
        master_paths=[table_path(tables_dir, "security_master")], root=root, report_as_of=as_of
    )
    stream = price_streams.staged_price_stream(spark, **_streamed(spark, tables_dir, "stg_prices"))
    ingest.run(stream, f"{root}/checkpoint")
    return ingest


def stream_price_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream staged prices into a newest-wins history with side outputs."""
    return _price_ingest(spark, tables_dir, "stream_price_ingest").history(spark)


def stream_trailing_stats(spark: SparkSession, tables_dir: str, as_of: str = STAGED_REPORT_DATE) -> DataFrame:
    """Keep the trailing-year report current while staged prices stream in."""
    ingest = _price_ingest(spark, tables_dir, "stream_trailing_stats", as_of)
    report = ingest.report(spark)
    if report is None:
        return stats.trailing_price_stats(ingest.history(spark), _t(spark, tables_dir, "security_master"), as_of)
    return report


def stream_unmatched_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of streamed staged rows per unknown symbol."""
    root = _kept_for(spark, tables_dir, "stream_unmatched_symbols", "stg_prices", "security_master")
    stream = price_streams.staged_price_stream(spark, **_streamed(spark, tables_dir, "stg_prices"))
    return price_streams.run_unmatched_symbol_counts(
        stream, _t(spark, tables_dir, "security_master"), f"{root}/counts", f"{root}/checkpoint"
    )


def stream_security_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply delivered ticker files to the master in delivery order, as a stream."""
    root = _kept_for(spark, tables_dir, "stream_security_upserts", "feed_archives", "security_master")
    sink = security_streams.SecurityDeliveries([table_path(tables_dir, "security_master")], root)
    stream = security_streams.delivered_file_stream(spark, **_streamed(spark, tables_dir, "feed_archives"))
    return sink.run(stream, f"{root}/checkpoint")
