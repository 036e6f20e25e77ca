"""The trailing-year report as a routine SQL sessions can call by name.

``register_price_stats_routine`` defines a temporary SQL table function
``price_stats(as_of DATE)`` over two registered views, so an analyst writes

    SELECT * FROM price_stats(DATE '2024-12-31')

The body is plain Spark SQL: the period bounds fold to constants for each
call, reach the Parquet scan as pushed filters, and the aggregate runs with
map-side partial aggregation, exactly as the DataFrame form does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources.store import dataset_tag
from pricelake.sources.tables import read_table
from pricelake.specs import SHORT_HISTORY_ROWS, SHORT_HISTORY_WARNING

ROUTINE_NAME = "price_stats"


def register_price_stats_routine(
    spark: SparkSession,
    history_view: str,
    master_view: str,
    name: str = ROUTINE_NAME,
    threshold: int = SHORT_HISTORY_ROWS,
    message: str = SHORT_HISTORY_WARNING,
) -> str:
    """Define ``name(as_of DATE)`` returning the report for ``as_of``."""
    warning = message.replace("'", "''")
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(as_of DATE)
RETURNS TABLE (
  permaticker BIGINT, ticker STRING, name STRING, close_price_adjusted DOUBLE, avg_price DOUBLE,
  min_price DOUBLE, max_price DOUBLE, price_count INT, Comment STRING)
RETURN
  SELECT s.permaticker, m.ticker, m.name, s.close_price_adjusted, s.avg_price, s.min_price, s.max_price,
         s.price_count,
         CASE WHEN s.price_count < {int(threshold)} THEN '{warning}' ELSE '' END AS Comment
  FROM (
    SELECT permaticker,
           max_by(close_price_adjusted, date) AS close_price_adjusted,
           avg(close_price_adjusted) AS avg_price,
           min(close_price_adjusted) AS min_price,
           max(close_price_adjusted) AS max_price,
           CAST(count(1) AS INT) AS price_count
    FROM {history_view}
    WHERE date >= add_months(as_of, -12) AND date <= as_of
    GROUP BY permaticker) s
  JOIN {master_view} m ON m.permaticker = s.permaticker
""")
    return name


def price_stats_procedure(spark: SparkSession, tables_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Register the dataset's tables as views and the routine over them, then
    call the routine from SQL. View names carry a tag of the dataset folder,
    so they do not replace views of the same table names."""
    tag = dataset_tag(tables_dir)
    history_view, master_view = f"price_history_{tag}", f"security_master_{tag}"
    read_table(spark, tables_dir, "price_history").createOrReplaceTempView(history_view)
    read_table(spark, tables_dir, "security_master").createOrReplaceTempView(master_view)
    name = register_price_stats_routine(spark, history_view, master_view)
    return spark.sql(f"SELECT * FROM {name}(DATE '{as_of}')")
