"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Vectors are scaled to length 1 and projected on random directions; in each
hash table a vector falls into one bucket of cells ``width`` wide. A query
visits its own bucket and the neighbouring ones in the order in which they
are most likely to hold near vectors. Candidates of all tables are merged and
ranked by their exact cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of either side that one block of comparisons holds, about.
BLOCK_ROWS = 8192
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Hashing:
    """Few wide cells suit vectors whose nearest neighbours are not very near; narrower ones visit less."""

    tables: int = 3
    projections: int = 4
    width: float = 2.0
    probes: int = 12
    seed: int = 3

    def cells(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell per projection and its place within the cell (0 to 1)."""
        random = np.random.default_rng([self.seed, table])
        directions = random.normal(size=(vectors.shape[1], self.projections))
        place = (vectors @ directions) / self.width + random.random(self.projections)
        return np.floor(place).astype(np.int64), place - np.floor(place)

    def bucket(self, cells: np.ndarray, table: int) -> np.ndarray:
        codes = np.full(cells.shape[:-1], table, dtype=np.int64)
        for k in range(self.projections):
            codes = codes * 1009 + np.clip(cells[..., k], -500, 500) + 500
        return codes

    def probed(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Buckets to visit per vector, best first: the squared way to a neighbouring cell ranks it."""
        cells, place = self.cells(vectors, table)
        steps = np.array(list(itertools.product((-1, 0, 1), repeat=self.projections)))
        way = np.stack([place, np.zeros_like(place), 1 - place])
        cost = sum(way[steps[:, k] + 1, :, k].T ** 2 for k in range(self.projections))
        best = np.argsort(cost, axis=1, kind="stable")[:, : self.probes]
        return self.bucket(cells[:, None, :] + steps[best], table)


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_in_block(index: pa.Table, queries: pa.Table, size: int, k: int) -> pa.Table:
    """The ``k`` nearest index rows of each query of one block, its own row left out."""
    out: list[tuple] = []
    if index.num_rows and queries.num_rows:
        ids, rows = index["id"].to_numpy(), unit_vectors(index["vector"].combine_chunks(), size)
        own, asked = queries["id"].to_numpy(), unit_vectors(queries["vector"].combine_chunks(), size)
        for start in range(0, len(own), 256):
            scores = asked[start : start + 256] @ rows.T
            scores[own[start : start + 256, None] == ids[None, :]] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -2.0)
            for i, (line, bound) in enumerate(zip(scores, least), start):
                near = np.flatnonzero(line >= max(bound - 1e-12, -2))
                exact = (rows[near] * asked[i]).sum(1)  # equal vectors get equal scores here
                for j in np.lexsort((ids[near], -exact))[:k]:
                    out.append((own[i], ids[near[j]], exact[j]))
    columns = list(zip(*out)) or [[], [], []]
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    names=["query_id", "vec_id", "score"])


def search_blocks(index: DataFrame, queries: DataFrame, size: int, k: int) -> DataFrame:
    """Compare the index rows and queries (bucket, id, vector) that share a bucket.

    A bucket of either side is cut into blocks of about BLOCK_ROWS rows, and
    every pair of blocks is a group of its own, so no bucket is too large.
    """
    queries = queries.toDF(*queries.columns)  # its columns stay apart where both sides come from one table
    parts = lambda n: F.ceil(F.col(n) / BLOCK_ROWS).cast("int")
    sizes = (index.groupBy("bucket").agg(F.count("*").alias("n")).join(queries.groupBy("bucket").agg(F.count("*").alias("m")), "bucket")
             .select("bucket", parts("n").alias("n"), parts("m").alias("m")))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        mine, others = F.pmod(F.xxhash64("id"), F.col(own)).cast("int"), F.sequence(F.lit(0), F.col(other) - 1)
        return side.join(sizes, "bucket").select("bucket", mine.alias(own), F.explode(others).alias(other), "id", "vector")

    block = ["bucket", "n", "m"]
    return (dealt(index, "n", "m").groupBy(*block).cogroup(dealt(queries, "m", "n").groupBy(*block))
            .applyInArrow(lambda left, right: nearest_in_block(left, right, size, k), FOUND))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, hashing: Hashing = Hashing()) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest rows found for each query.

    ``vectors`` holds vec_id and embedding; ``is_query`` is a condition on
    vec_id. A query's own row is no candidate; repeated vectors are, and ties
    go to the smaller vec_id. Vectors that are null or zero, hold a null or
    non-finite component, or differ in length from most others take no part.
    A query for which the visited buckets hold fewer than ``k`` rows is
    compared with all rows, so only tables of at most ``k`` rows give fewer.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
              .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x)))
              .where((squares > 0) & (squares < float("inf"))))
    usual = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows = usual["size"], usual["count"]
    usable = usable.where(F.size("vector") == size)

    def hashed(probe: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                unit = unit_vectors(batch.column("vector"), size)
                for table in range(hashing.tables):
                    codes = hashing.probed(unit, table) if probe else hashing.bucket(hashing.cells(unit, table)[0], table)[:, None]
                    rows = pa.array(np.repeat(np.arange(len(unit)), codes.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(codes.ravel()), batch.column("id").take(rows), batch.column("vector").take(rows)],
                                                     names=["bucket", "id", "vector"])
        return run

    schema = "bucket long, id long, vector array<double>"
    queries = usable.where(is_query(F.col("id")))
    found = search_blocks(usable.mapInArrow(hashed(False), schema), queries.mapInArrow(hashed(True), schema), size, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = lambda df: df.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    found = rank(found).checkpoint()
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, rows - 1))
    short = queries.join(enough, F.col("id") == F.col("query_id"), "left_anti").withColumn("bucket", F.lit(0))
    if rows > 1 and not short.isEmpty():
        again = rank(search_blocks(usable.withColumn("bucket", F.lit(0)), short, size, k))
        found = found.join(again.select("query_id").distinct(), "query_id", "left_anti").unionByName(again)
    return found.select("query_id", "rank", "vec_id", "score")
