"""Loading the security master: type, set aside bad rows, upsert by permaticker."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelake.operators.conform import (
    CONFORM_SECURITIES_SQL,
    _MASTER_COLS,
    _master_failed,
    _typed_master_columns,
    type_securities,
)
from pricelake.operators.quality import audit_staged_securities
from pricelake.sources import store
from pricelake.specs import MASTER_KEY, MASTER_NAMES, MASTER_REQUIRED, MASTER_SCHEMA, MASTER_VALUE_NAMES


def judge_security_rows(staged: DataFrame) -> DataFrame:
    """The staged master typed, with the staged text in ``_staged`` and in ``_final`` why a row is set aside, if it is.

    A row is set aside when its id or a non-blank date cannot be typed, when a
    required column is NULL after typing, or when its typed id is shared with
    another row that is not an exact repeat. Exact repeats count once.
    """
    distinct = staged.select(*MASTER_NAMES).dropDuplicates()
    typed = type_securities(distinct, keep=MASTER_NAMES)
    missing = F.col("_missing_fields")
    reason = (
        F.when(F.size("_failed_fields") > 0, F.concat(F.lit("unparseable: "), F.array_join("_failed_fields", ",")))
        .when(F.size(missing) > 0, F.concat(F.lit("missing required: "), F.array_join(missing, ",")))
    )
    checked = typed.withColumn("_reason", reason)
    # Count the valid rows per typed id. Filters stay above the window: below
    # it, the optimizer would derive constraints through every typed alias.
    holders = F.count(F.when(F.col("_reason").isNull(), F.lit(1))).over(Window.partitionBy(MASTER_KEY))
    final_reason = F.when(F.col("_reason").isNotNull(), F.col("_reason")).when(
        F.col("_holders") > 1, F.lit("repeated id")
    )
    return checked.withColumn("_holders", holders).select(*MASTER_NAMES, "_staged", final_reason.alias("_final"))


def split_security_rows(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split judged rows into (rows to apply, rows set aside with a reason)."""
    kept = judged.where(F.col("_final").isNull()).select(*MASTER_NAMES)
    aside = judged.where(F.col("_final").isNotNull()).select(
        *(F.col(f"_staged.{n}").alias(n) for n in MASTER_NAMES), F.col("_final").alias("reason")
    )
    return kept, aside


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` replace target rows with the same key; others are inserted.

    Target rows without a source row stay. Columns are matched by name.
    """
    untouched = target.join(source.select(*keys), keys, "left_anti")
    return source.select(*target.columns).unionByName(untouched)


def repeated_keys(source: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that are NULL or held by more than one source row."""
    counted = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return counted.where((F.col("n") > 1) | null_key)


def upsert_checked(target: DataFrame, source: DataFrame, keys: list[str], root: str) -> list[str]:
    """Refuse a source with NULL or repeated keys, else write and publish the upsert."""
    bad = repeated_keys(source, keys)
    if not bad.isEmpty():
        raise store.ConstraintViolation(f"source keys are NULL or repeated: {bad.limit(5).collect()}")
    merged = upsert(target, source, keys)
    return store.write_checked_version(merged, root, check=lambda df: repeated_keys(df, keys))


def upsert_changes(target: DataFrame, kept: DataFrame) -> DataFrame:
    """Classify each key as insert, update or unchanged, counting changed columns."""
    t = target.select(*(F.col(n).alias(f"t_{n}") for n in MASTER_NAMES))
    s = kept.select(*(F.col(n).alias(f"s_{n}") for n in MASTER_NAMES))
    joined = t.join(s, F.col(f"t_{MASTER_KEY}") == F.col(f"s_{MASTER_KEY}"), "full_outer")
    changed = sum(
        (~F.col(f"t_{n}").eqNullSafe(F.col(f"s_{n}"))).cast("int") for n in MASTER_VALUE_NAMES
    )
    in_t = F.col(f"t_{MASTER_KEY}").isNotNull()
    in_s = F.col(f"s_{MASTER_KEY}").isNotNull()
    return joined.select(
        F.coalesce(F.col(f"s_{MASTER_KEY}"), F.col(f"t_{MASTER_KEY}")).alias("permaticker"),
        F.when(in_t & in_s, "update").when(in_s, "insert").otherwise("unchanged").alias("action"),
        F.when(in_t & in_s, changed).otherwise(0).cast("int").alias("changed_columns"),
    )


@dataclass
class SecurityLoad:
    master: DataFrame
    set_aside: DataFrame
    audits: DataFrame
    row_count: int
    paths: list[str]


def load_securities(staged: DataFrame, target: DataFrame, root: str) -> SecurityLoad:
    """Audit, type and upsert the staged master; publish the new master version.

    Writes new versions of ``<root>/master``, ``<root>/set_aside`` and
    ``<root>/audits``; the previous master stays current if any step fails.
    The typed rows are written once and every later step reads them.
    """
    spark = staged.sparkSession
    audits = audit_staged_securities(staged)
    kept, aside = split_security_rows(spark.read.parquet(store.write_segment(judge_security_rows(staged), f"{root}/judged")))
    aside_path = store.write_checked_version(aside, f"{root}/set_aside")
    audit_path = store.write_checked_version(audits, f"{root}/audits")
    master_paths = upsert_checked(target.select(*MASTER_NAMES), kept, [MASTER_KEY], f"{root}/master")
    master = spark.read.schema(MASTER_SCHEMA).parquet(*master_paths)
    return SecurityLoad(
        master=master,
        set_aside=spark.read.parquet(*aside_path),
        audits=spark.read.parquet(*audit_path),
        row_count=master.count(),
        paths=master_paths,
    )


# ------------------------------------------------------------- results as SQL

_KEPT_CTE = f"""
d AS (SELECT DISTINCT * FROM stg_tickers),
t AS (SELECT {_typed_master_columns('d')}, {_master_failed('d')} AS _failed FROM d),
v AS (SELECT * FROM t WHERE NOT _failed AND NOT ({" OR ".join(f'"{n}" IS NULL' for n in MASTER_REQUIRED)})),
kept AS (SELECT {_MASTER_COLS} FROM v WHERE permaticker IN (SELECT permaticker FROM v GROUP BY permaticker HAVING count(*) = 1))
"""

LOAD_SECURITIES_SQL = f"""
WITH {_KEPT_CTE}
SELECT * FROM kept
UNION ALL
SELECT {_MASTER_COLS} FROM security_master WHERE permaticker NOT IN (SELECT permaticker FROM kept)
"""

UPSERT_SECURITY_MASTER_SQL = f"""
WITH src AS ({CONFORM_SECURITIES_SQL}),
bad AS (SELECT 1 FROM src GROUP BY permaticker HAVING count(*) > 1 OR permaticker IS NULL)
SELECT * FROM (
  SELECT * FROM src
  UNION ALL
  SELECT {_MASTER_COLS} FROM security_master WHERE permaticker NOT IN (SELECT permaticker FROM src WHERE permaticker IS NOT NULL)
) u WHERE NOT EXISTS (SELECT 1 FROM bad)
"""

MASTER_UPSERT_CHANGES_SQL = f"""
WITH {_KEPT_CTE}
SELECT COALESCE(k.permaticker, m.permaticker) AS permaticker,
       CASE WHEN k.permaticker IS NOT NULL AND m.permaticker IS NOT NULL THEN 'update'
            WHEN k.permaticker IS NOT NULL THEN 'insert' ELSE 'unchanged' END AS action,
       CAST(CASE WHEN k.permaticker IS NOT NULL AND m.permaticker IS NOT NULL THEN
         {" + ".join(f'CAST(k."{n}" IS DISTINCT FROM m."{n}" AS INTEGER)' for n in MASTER_VALUE_NAMES)}
       ELSE 0 END AS INTEGER) AS changed_columns
FROM security_master m FULL OUTER JOIN kept k ON k.permaticker = m.permaticker
"""
