"""Versioned tables in the shared folder, switched atomically.

A table is a folder of segments (``seg-<id>``, each written by one Spark job
whose ``_SUCCESS`` marker the output committer writes only after every task
has committed) and of numbered manifests (``v-00000001.manifest``, ...), each
listing the segments of one version. A write adds a segment, checks the
written rows and publishes a new manifest; readers take the newest manifest.
A crashed, killed or failing write is therefore never read, and the previous
version stays current until the switch. An append publishes the old segments
plus a new one, so it costs only the new rows. A table can also be kept as
one folder per partition value (``seg-<id>/year=2024``); a merge then
rewrites only the partitions its rows touch (``merge_partitions``). Nothing
is deleted: superseded segments are left for a retention job.

Loads that must survive restarts write each attempt to a fresh folder under a
run folder named by their inputs, and commit the run with a marker naming the
winning attempt. A rerun with unchanged inputs finds the marker and reuses
the committed outputs.

The shared folder is the session's ``spark.checkpoint.dir``, which a cluster
points at storage every executor and a restarted driver can reach.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v-(\d{8})\.manifest$")
RUN_COMMITTED = "_COMMITTED"


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def dataset_tag(tables_dir: str) -> str:
    """A short stable tag naming outputs derived from one input folder."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def job_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where a job keeps the tables it writes for one input folder."""
    return f"{shared_root(spark)}/pricelake/{dataset_tag(tables_dir)}/{job}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    """Write a small file so it appears whole: write a hidden file, then rename."""
    fs, p = _fs(spark, path)
    jvm = spark._jvm
    if not overwrite and fs.exists(p):
        raise FileExistsError(path)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp-{uuid.uuid4().hex[:8]}-{p.getName()}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def is_committed(spark: SparkSession, path: str) -> bool:
    """True once Spark has committed every task of the write to ``path``."""
    return exists(spark, f"{path}/_SUCCESS")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Published version numbers of a table, oldest first."""
    out = []
    for name in list_names(spark, root):
        m = _VERSION.match(name)
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def _manifest(root: str, version: int) -> str:
    return f"{root}/v-{version:08d}.manifest"


def current_segments(spark: SparkSession, root: str) -> list[str]:
    """Segment folders of the newest published version; empty if there is none."""
    taken = versions(spark, root)
    if not taken:
        return []
    text = read_text(spark, _manifest(root, taken[-1])) or ""
    return [f"{root}/{line}" for line in text.splitlines() if line.strip()]


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The table's current rows, or None if no version was published yet."""
    segments = current_segments(spark, root)
    if not segments:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*segments)


def write_segment(
    df: DataFrame,
    root: str,
    configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None,
) -> str:
    """Write ``df`` to a fresh segment folder under ``root``; nothing reads it yet."""
    path = f"{root}/seg-{uuid.uuid4().hex[:16]}"
    writer = df.write.mode("errorifexists").format("parquet")
    if configure is not None:
        writer = configure(writer)
    writer.save(path)
    return path


def newest_version(spark: SparkSession, root: str) -> int:
    """Number of the newest published version; 0 if there is none."""
    return max(versions(spark, root), default=0)


def publish(spark: SparkSession, root: str, segments: list[str], based_on: int | None = None) -> int:
    """Publish a new version made of ``segments``; return its number.

    With ``based_on``, the version whose segments the new one builds on, it
    refuses when another writer has published since.

    A segment is a folder Spark wrote under ``root`` or a partition folder
    inside one (``seg-<id>/year=2024``).

    The manifest is renamed into place under a name no earlier version used,
    so it appears whole and a concurrent publisher of the same number fails.
    """
    names = [seg[len(root) + 1:] if seg.startswith(root + "/") else seg.rsplit("/", 1)[-1] for seg in segments]
    for name in names:
        folder = f"{root}/{name.split('/', 1)[0]}"
        if not is_committed(spark, folder):
            raise RuntimeError(f"{folder} was not committed by Spark; refusing to publish it")
    taken = versions(spark, root)
    version = (taken[-1] + 1) if taken else 1
    if based_on is not None and version != based_on + 1:
        raise ConflictingWrite(f"{root} is at version {version - 1}, not {based_on}; read it again and repeat the write")
    write_text(spark, _manifest(root, version), "\n".join(names) + "\n", overwrite=False)
    return version


def write_checked_version(
    df: DataFrame,
    root: str,
    check: Callable[[DataFrame], DataFrame] | None = None,
    configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None,
    append: bool = False,
) -> list[str]:
    """Write ``df`` as a segment, check the written rows, then publish a version.

    With ``append`` the new version is the current segments plus the new
    one, so an append writes only the new rows; otherwise the new segment
    replaces the table. ``check`` gets the new version's rows and returns
    violations; any violation raises before publishing, so readers keep the
    previous version. Returns the new version's segment paths.
    """
    spark = df.sparkSession
    base = newest_version(spark, root) if append else None
    segments = (current_segments(spark, root) if append else []) + [write_segment(df, root, configure)]
    if check is not None:
        bad = check(spark.read.parquet(*segments))
        if not bad.isEmpty():
            raise ConstraintViolation(f"{root} failed its check; first violations: {bad.limit(5).collect()}")
    publish(spark, root, segments, base)
    return segments


def append_once(df: DataFrame, root: str, tag: str) -> list[str]:
    """Append ``df`` as a segment tagged ``tag`` unless the current version
    already holds a segment with that tag.

    Streaming sinks tag segments with the micro-batch id, so a batch that is
    replayed after a restart adds its rows once.
    """
    spark = df.sparkSession
    prefix = f"seg-{tag}-"
    base = newest_version(spark, root)
    current = current_segments(spark, root)
    if any(seg.rsplit("/", 1)[-1].startswith(prefix) for seg in current):
        return current
    path = f"{root}/{prefix}{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    publish(spark, root, current + [path], base)
    return current + [path]


def merge_partitions(
    rows: DataFrame,
    root: str,
    partition: str,
    partition_of,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    check: Callable[[DataFrame], DataFrame] | None = None,
    initial: DataFrame | None = None,
) -> list[str]:
    """Merge ``rows`` into a table stored as one segment folder per partition
    value, rewriting only the partitions the rows touch.

    ``partition_of`` is the column expression giving a row's partition value
    and ``partition`` its name; ``combine(stored, rows)`` returns the merged
    rows of the touched partitions. When the table has no version yet, it is
    seeded from ``initial`` in the same write. The new version lists the
    untouched partition folders unchanged plus freshly written ones, after
    ``check`` found no violations in the rewritten rows. ``rows`` is kept on
    the executors while it is used twice (touched values, then the merge).
    """
    spark = rows.sparkSession
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = newest_version(spark, root)
        current = current_segments(spark, root)
        touched = sorted(r[0] for r in rows.select(partition_of.alias("_p")).distinct().collect())
        unsplit = [s for s in current if f"/{partition}=" not in s]
        if unsplit:
            # Segments written without the partition layout are read as the
            # stored rows and rewritten once into partition folders.
            initial = spark.read.schema((initial if initial is not None else rows).schema).parquet(*current)
            current = []
        schema = (initial if initial is not None else rows).schema
        if current:
            stored_paths = partition_segments(current, partition, touched)
            stored = spark.read.schema(schema).parquet(*stored_paths) if stored_paths else None
            kept = [s for s in current if s not in stored_paths]
            untouched = None
        else:
            stored = None if initial is None else initial.where(partition_of.isin(touched))
            untouched = None if initial is None else initial.where(~F.coalesce(partition_of.isin(touched), F.lit(False)))
            kept = []
        if stored is None:
            stored = spark.createDataFrame([], rows.schema)
        merged = combine(stored, rows)
        written = merged if untouched is None else merged.unionByName(untouched.select(*merged.columns))
        fresh = write_partitions(written, root, partition, partition_of)
        if check is not None and fresh:
            bad = check(spark.read.schema(merged.schema).parquet(*fresh))
            if not bad.isEmpty():
                raise ConstraintViolation(f"{root} failed its check; first violations: {bad.limit(5).collect()}")
        publish(spark, root, kept + fresh, base)
        return kept + fresh
    finally:
        rows.unpersist()


def partition_segments(segments: list[str], partition: str, values: list) -> list[str]:
    """Those of ``segments`` that hold one of the partition's ``values``."""
    ends = tuple(f"/{partition}={v}" for v in values)
    return [s for s in segments if s.endswith(ends)]


def write_partitions(df: DataFrame, root: str, partition: str, partition_of) -> list[str]:
    """Write ``df`` as a new segment split by ``partition``; return its partition folders.

    Rows are first brought together by partition value in pieces of the
    session's advisory size, so that a large partition is written by many
    tasks and a small one as one file, not as a file from every task.
    """
    spark = df.sparkSession
    rows = df.withColumn(partition, partition_of).hint("rebalance", partition)
    segment = write_segment(rows, root, lambda w: w.partitionBy(partition))
    return [f"{segment}/{name}" for name in list_names(spark, segment) if name.startswith(f"{partition}=")]


class ConflictingWrite(RuntimeError):
    """Raised when another writer published a version first; nothing was published."""


class ConstraintViolation(RuntimeError):
    """Raised when rows break a declared constraint; nothing was published."""


# ------------------------------------------------------------------ load runs


def content_digest(df: DataFrame) -> str:
    """The number of rows and a sum of their hashes: equal for equal rows in any order."""
    columns = [F.col(f"`{name}`") for name in df.columns]
    # Hashing skips nulls, so where they are is hashed as well.
    row = F.xxhash64(*columns, *(c.isNull() for c in columns))
    return "{}|{}".format(*df.agg(F.count("*"), F.sum(row.cast("decimal(38,0)"))).first())


def inputs_fingerprint(*frames: DataFrame, params: object = None, whole_tables: bool = False) -> str:
    """A stable id for a run over these inputs and parameters.

    It combines the names, sizes and modification times of the files that
    the inputs read, so a rerun with unchanged inputs finds the earlier run,
    also from a new driver process, and changed inputs start a new one. Files
    are listed by folder. Filtered and in-memory inputs are told apart by a
    digest of their rows, which reads them once; ``whole_tables`` says that the
    inputs are all rows of their files, and leaves it out.
    """
    h = hashlib.sha1(repr(params).encode())
    for df in frames:
        spark = df.sparkSession
        files = {unquote(urlsplit(f).path) for f in df.inputFiles()}
        h.update(f"{sorted(df.dtypes)}".encode())
        if not whole_tables:
            h.update(content_digest(df).encode())
        for folder in sorted({f.rsplit("/", 1)[0] for f in df.inputFiles()}):
            fs, p = _fs(spark, unquote(folder))
            for st in sorted(fs.listStatus(p), key=lambda st: st.getPath().getName()):
                if (name := st.getPath().toUri().getPath()) in files:
                    h.update(f"{name}|{st.getLen()}|{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def committed_attempt(spark: SparkSession, run_root: str) -> str | None:
    """The attempt folder a finished run committed, if any."""
    text = read_text(spark, f"{run_root}/{RUN_COMMITTED}")
    return None if text is None else text.strip()


def new_attempt(run_root: str) -> str:
    """A fresh attempt folder; outputs of stopped attempts are never read."""
    return f"{run_root}/attempt-{uuid.uuid4().hex[:12]}"


def commit_attempt(spark: SparkSession, run_root: str, attempt: str, outputs: list[str]) -> str:
    """Commit a run once every output of the attempt is committed by Spark.

    The marker is published by rename, so exactly one attempt wins; a losing
    concurrent attempt returns the winner.
    """
    for name in outputs:
        if not is_committed(spark, f"{attempt}/{name}"):
            raise RuntimeError(f"{attempt}/{name} is incomplete")
    marker = f"{run_root}/{RUN_COMMITTED}"
    try:
        if not exists(spark, marker):
            write_text(spark, marker, attempt, overwrite=False)
    except Exception:
        if not exists(spark, marker):
            raise
    return committed_attempt(spark, run_root)
