"""Let documents that share a key meet in blocks of bounded size, however many share it.

Members of a small key meet in one block. Those of a large one are dealt over
several, each of which also gets the key's first member, so groups of near
copies are joined through it. Members that this leaves in different groups
then meet as well: those outside the key's largest group with all others.
No key's members are ever in one task, and no pairs are listed before they
have been compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.shared import written
from pricelake.operators.components import connected_components

#: Documents of one block, about.
BLOCK_DOCUMENTS = 2000


def spanning_pairs(ids: np.ndarray, near: np.ndarray, parts: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that join what the symmetric matrix ``near`` connects, at most two for each row.

    Rows with equal ``parts`` are known to be joined, so no pair is needed between them.
    """
    _, part, members = np.unique(parts, return_inverse=True, return_counts=True)
    largest = part == members.argmax()
    rows, hub = np.flatnonzero(~largest), np.flatnonzero(largest)
    across, within = near[np.ix_(rows, hub)], near[np.ix_(rows, rows)]
    pairs = [(int(ids[rows[x]]), int(ids[hub[across[x].argmax()]])) for x in np.flatnonzero(across.any(1))]
    left = np.ones(len(rows), bool)
    for start in range(len(rows)):
        if not left[start]:
            continue
        left[start], reached = False, [start]
        while reached:
            at = reached.pop()
            found = np.flatnonzero(within[at] & left)
            left[found] = False
            reached.extend(found)
            pairs.extend((int(ids[rows[at]]), int(ids[rows[x]])) for x in found)
    return pairs


def cuts(documents: Column, weight: Column | None = None, most: int = 1) -> Column:
    """Blocks needed for so many documents of so much total ``weight``, of which a block takes about ``most``."""
    needed = documents / BLOCK_DOCUMENTS
    return F.ceil(needed if weight is None else F.greatest(needed, weight / most)).cast("int")


def linked_by_key(keyed: DataFrame, compare: Callable[[DataFrame], DataFrame], most: int = 1 << 62) -> DataFrame:
    """Links (a, b) that join every two members of a key that ``compare`` finds alike.

    ``keyed`` has (id, part, weight, key) rows; members of equal ``part`` are
    joined already, and keys with one part only are left out. ``most`` bounds
    a block's total weight. ``compare`` gets (id, part, block) rows and returns
    links within each block; it need not link members of equal ``part``.
    """
    members = (keyed.groupBy("key").agg(F.count("*").alias("n"), F.sum("weight").alias("weights"), F.min("id").alias("first"), F.min("part").alias("low"),
                                        F.max("part").alias("high"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids"))
               .where("low != high").dropDuplicates(["n", "ids"]))  # of keys with the same members one is enough
    members = written(members.select("key", "first", cuts(F.col("n"), F.col("weights"), most).alias("cuts")), "block-keys")
    own = F.pmod(F.xxhash64("id", "key"), "cuts").cast("int")
    places = F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0), F.col("cuts") - 1)).otherwise(F.array(own))
    placed = keyed.join(members, "key").select("id", "part", "key", F.explode(places).alias("i"))
    links = written(compare(placed.select("id", "part", F.struct("key", "i", F.lit(0).alias("j")).alias("block"))), "block-links")
    large = members.where("cuts > 1").select("key")
    if large.isEmpty():
        return links

    groups = connected_components(links.unionByName(keyed.select(F.col("id").alias("a"), F.col("part").alias("b"))), "a", "b")
    rows = keyed.join(large, "key").drop("part").join(groups, F.col("id") == F.col("node"), "left").select("id", "weight", "key", F.coalesce("component", "id").alias("part"))
    rows = written(rows, "block-rest")
    sizes = rows.groupBy("key", "part").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    main = F.max(F.struct("n", "weight", "part"))
    sizes = sizes.groupBy("key").agg(main.alias("main"), F.sum("n").alias("n"), F.sum("weight").alias("weight")).where("n > main.n")
    sizes = sizes.select("key", F.col("main.part").alias("most"), cuts(F.col("main.n"), F.col("main.weight"), most).alias("p"),
                         cuts(F.col("n") - F.col("main.n"), F.col("weight") - F.col("main.weight"), most).alias("q"))
    rows = rows.join(sizes, "key").withColumn("in_main", F.expr("part = most")).withColumn("own", F.pmod(F.xxhash64("id", "key"), F.expr("if(in_main, p, q)")).cast("int"))
    # Each part of the others meets each part of the largest group, and each other part of the others.
    across = F.transform(F.sequence(F.lit(0), F.expr("if(in_main, q, p) - 1")), lambda x: F.struct(F.when(F.col("in_main"), F.col("own")).otherwise(x).alias("i"), F.when(F.col("in_main"), x).otherwise(F.col("own")).alias("j")))
    among = F.transform(F.sequence(F.lit(0), F.col("q") - 1), lambda x: F.struct((-1 - F.least("own", x)).alias("i"), F.greatest("own", x).alias("j")))
    rest = rows.select("id", "part", "key", F.explode(F.when(F.expr("in_main or q = 1"), across).otherwise(F.concat(across, among))).alias("at"))
    more = written(compare(rest.select("id", "part", F.struct("key", "at.i", "at.j").alias("block"))), "block-links")
    return links.unionByName(more)
