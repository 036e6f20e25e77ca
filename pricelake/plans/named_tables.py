"""Tables that SQL users find by name: declared typed tables and staged text tables.

``publish_tables`` writes rows, checks them against the declared columns and
keys, and only then creates the tables, all or none. ``stage_by_name`` appends
delivered files to text tables that it creates if they are absent.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.plans.ingest import STAGING_SCHEMAS, land_decoded
from pricelake.sources import feeds, store
from pricelake.specs import MASTER_COLUMNS, MASTER_KEY, PRICE_COLUMNS, PRICE_KEY, ColumnSpec, schema_of

#: Table properties that hold the names of the key columns, in order, and of the
#: required ones, as Spark reads every column of a Parquet table as nullable.
KEY_PROPERTY, REQUIRED_PROPERTY = "primary_key", "required_columns"


@dataclass(frozen=True)
class TableSpec:
    """A named table's columns, which of them are required, and its key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def schema(self) -> T.StructType:
        return schema_of(self.columns)


TICKERS = TableSpec("TICKERS", MASTER_COLUMNS, (MASTER_KEY,))
PRICES = TableSpec("PRICES", PRICE_COLUMNS, PRICE_KEY)


def quoted(*names: str) -> str:
    return ".".join("`" + n.replace("`", "``") + "`" for n in names)


def create_statement(database: str, table: TableSpec, path: str) -> str:
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}{'' if c.nullable else ' NOT NULL'}" for f, c in zip(table.schema, table.columns))
    return (f"CREATE TABLE {quoted(database, table.name)} ({columns}) USING parquet LOCATION '{path}' "
            f"TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(table.key)}', '{REQUIRED_PROPERTY}' = '{','.join(table.required)}')")


def broken_rules(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Keys that repeat or whose rows leave a required column NULL, with both counts."""
    missing = F.greatest(*(F.col(c).isNull().cast("int") for c in table.required), F.lit(0))
    counted = rows.groupBy(*table.key).agg(F.count("*").alias("rows"), F.sum(missing).alias("rows_with_nulls"))
    return counted.where("rows > 1 or rows_with_nulls > 0")


def publish_tables(database: str, tables: list[tuple[TableSpec, DataFrame]]) -> None:
    """Write rows to new tables of ``database`` and create these under their names, or none of them.

    Columns are taken by name and cast to their declared types. The written
    rows are checked, so what is published is what was checked. A row that
    breaks a rule raises ``ConstraintViolation``; a name that is taken raises
    before anything is written.
    """
    spark = tables[0][1].sparkSession
    for table, _ in tables:
        if spark.catalog.tableExists(quoted(database, table.name)):
            raise ValueError(f"{database}.{table.name} exists already")
    location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    paths = {}
    for table, rows in tables:
        paths[table.name] = f"{location}/{table.name.lower()}-{uuid.uuid4().hex[:12]}"
        rows.select(*(F.col(quoted(f.name)).cast(f.dataType).alias(f.name) for f in table.schema)).write.parquet(paths[table.name])
    for table, _ in tables:
        bad = broken_rules(spark.read.schema(table.schema).parquet(paths[table.name]), table)
        if found := bad.limit(5).collect():
            raise store.ConstraintViolation(f"{table.name} breaks its declared rules: {found}")
    created = []
    try:
        for table, _ in tables:
            spark.sql(create_statement(database, table, paths[table.name]))
            created.append(table.name)
    except Exception:
        for name in created:
            spark.sql(f"DROP TABLE {quoted(database, name)}")
        raise


def filled_counts(rows: DataFrame, filled) -> DataFrame:
    """position, column_name, records and filled for every column, counted in one pass; ``filled`` tests a column."""
    counts = rows.agg(F.count("*").alias("records"), *(F.count(F.when(filled(F.col(quoted(c))), 1)).alias(f"_{i}") for i, c in enumerate(rows.columns, 1)))
    each = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"_{i}").alias("filled")) for i, c in enumerate(rows.columns, 1)))
    return counts.select("records", F.inline(each)).select("position", "column_name", "records", "filled")


def declared_columns(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """What the catalog declares for each column of the named tables, with the table's rows and the column's non-NULL values."""
    out = []
    for name in names:
        properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(database, name)}").collect()}
        key, required = (properties.get(p, "").split(",") for p in (KEY_PROPERTY, REQUIRED_PROPERTY))
        columns = [(c.name, c.dataType, c.name in required, key.index(c.name) + 1 if c.name in key else None) for c in spark.catalog.listColumns(quoted(database, name))]
        declared = spark.createDataFrame(columns, "column_name string, data_type string, required boolean, key_position int")
        counts = filled_counts(spark.table(quoted(database, name)), lambda c: c.isNotNull())
        out.append(counts.join(F.broadcast(declared), "column_name").select(  # one row for each column of a table
            F.lit(name.upper()).alias("table_name"), "position", "column_name", "data_type", "required", "key_position", "records", "filled"))
    result = out[0]
    for more in out[1:]:
        result = result.unionByName(more)
    return result


def stage_by_name(files: DataFrame, database: str, root: str) -> list[str]:
    """Append every acceptable delivered file to its text table of ``database``; return the tables' names.

    A file of PRICES or TICKERS goes to STG_PRICES or STG_TICKERS, created with
    all columns of that feed if absent, also for a file with a header only.
    Rows are matched by column name: one that the file or feed lacks is NULL.
    An existing table keeps its rows, so staging files again adds them again.
    """
    spark = files.sparkSession
    decoded = land_decoded(files, root)
    verdicts = feeds.file_verdicts(decoded)
    accepted = {r.target for r in verdicts.where("reason is null").select("target").distinct().collect()}
    names = []
    for target in sorted(accepted):
        name = quoted(database, f"STG_{target}")
        columns = ", ".join(f"{quoted(c)} STRING" for c in STAGING_SCHEMAS[target].names)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")
        rows = feeds.feed_records(decoded, verdicts, target)
        rows = rows.select(*(F.col(quoted(c)) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in spark.table(name).columns))
        rows.write.insertInto(name)
        names.append(f"STG_{target}")
    return names


def staged_columns(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """For each column of the staged tables: the table's rows, and how many hold text there."""
    result = None
    for name in names:
        counts = filled_counts(spark.table(quoted(database, name)), lambda c: c != "").select(F.lit(name.upper()).alias("table_name"), "*")
        counts = counts.select("table_name", "position", "column_name", "records", "filled")
        result = counts if result is None else result.unionByName(counts)
    return result if result is not None else spark.createDataFrame([], "table_name string, position int, column_name string, records long, filled long")
