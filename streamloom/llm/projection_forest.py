"""Approximate nearest neighbours with a forest of random-projection trees.

Trees are grown on a bounded sample: each node splits its vectors at the median
of a random projection.  The splits are small and go to every task; all vectors
are then placed in their leaf of each tree.  A query walks all trees through one
priority queue ordered by its distance to the splits, so it visits the most
promising leaves of the whole forest first.  Vectors in visited leaves are
compared with the query by exact cosine in double precision.

Equal vectors are searched as one, of which only the few smallest ids can be in a
result, so a vector that a large part of the table repeats is one candidate.
Leaves are cut into chunks by row count before queries meet them, so no task
holds a whole leaf of a large table.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from streamloom.llm.common import read_table, stored

#: Vectors that the trees are grown on, chosen by hash.
SAMPLE = 20_000
TREES = 8
#: Vectors of the sample in a leaf.
LEAF = 64
#: Leaves of the forest that a query visits.
VISITS = 300
#: Rows of a leaf that one group compares.
CHUNK = 4096


@dataclass
class Tree:
    """Splits of one tree; a child below 0 is leaf -1 - child."""

    normals: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    leaves: int

    @classmethod
    def grow(cls, vectors: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
        normals, cuts, children, leaves = [], [], [], 0

        def split(own: np.ndarray) -> int:
            nonlocal leaves
            if len(own) > leaf:
                a, b = vectors[rng.choice(own, 2, replace=False)]
                normal = a - b if np.any(a != b) else rng.normal(size=vectors.shape[1])
                normal = normal / np.linalg.norm(normal)
                along = vectors[own] @ normal
                cut = np.median(along)
                left = along < cut
                if left.any():
                    node = len(cuts)
                    normals.append(normal)
                    cuts.append(cut)
                    children.append(None)
                    children[node] = (split(own[left]), split(own[~left]))
                    return node
            leaves += 1
            return -leaves

        split(np.arange(len(vectors)))
        width = vectors.shape[1]
        return cls(np.array(normals).reshape(-1, width), np.array(cuts), np.array(children, int).reshape(-1, 2), leaves)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector."""
        node = np.full(len(vectors), 0 if len(self.cuts) else -1)
        live = np.flatnonzero(node >= 0)
        while len(live):
            at = node[live]
            right = np.einsum("ij,ij->i", vectors[live], self.normals[at]) >= self.cuts[at]
            node[live] = self.children[at, right.astype(int)]
            live = live[node[live] >= 0]
        return -1 - node


def visited_leaves(trees: list[Tree], query: np.ndarray, visits: int) -> list[tuple[int, int]]:
    """Tree and leaf of the ``visits`` most promising leaves, from one queue over all trees.

    The priority of a branch is the smallest margin by which the query lies on its side of the splits above.
    """
    margins = [t.normals @ query - t.cuts for t in trees]
    queue = [(-np.inf, i, 0 if len(t.cuts) else -1) for i, t in enumerate(trees)]
    heapq.heapify(queue)
    out = []
    while queue and len(out) < visits:
        cost, tree, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[tree][node]
            near = int(margin >= 0)
            heapq.heappush(queue, (max(cost, abs(margin)), tree, int(trees[tree].children[node, 1 - near])))
            node = int(trees[tree].children[node, near])
        out.append((tree, -1 - node))
    return out


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows whose id is given and whose vector is whole, finite and not zero, as (id, vec, h1, h2)."""
    v = F.col("vec")
    return (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vec"))
            .where(F.col("id").isNotNull() & v.isNotNull())
            .where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .where(F.exists(v, lambda x: x != 0))
            .withColumns({"h1": F.xxhash64("vec", F.lit(1)), "h2": F.xxhash64("vec", F.lit(2))}))


def _matrix(column: pd.Series) -> np.ndarray:
    """Unit vectors of a column of lists; scaling by a power of two first keeps squares in range."""
    m = np.stack(column.to_numpy()).astype(np.float64)
    m = np.ldexp(m, -np.frexp(np.abs(m).max(axis=1, keepdims=True))[1])
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def nearest(vectors: DataFrame, is_query: Callable[[Column], Column], k: int = 5, key: str = "vec_id",
            vector: str = "embedding", trees: int = TREES, leaf: int = LEAF, visits: int = VISITS,
            sample: int = SAMPLE, seed: int = 11) -> DataFrame:
    """The ``k`` nearest rows found for each row whose id satisfies ``is_query``.

    A query is never its own neighbour.  Nearest first, ties to the smaller id.  Rows
    with a null id, or a vector that is null, zero, not finite or not of the most
    common length, take no part.  Repeated rows count once, and an id with several
    vectors is as near as the nearest of them.  Other columns are not read; an empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, key, vector)
    width = usable.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ids = stored(usable.where(F.size("vec") == width[0]["n"]).dropDuplicates(["id", "h1", "h2"]), "nearest_vectors")
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest others of any query.
    few = Window.partitionBy("h1", "h2").orderBy("id")
    classes = stored(ids.withColumn("n", F.row_number().over(few)).where(F.col("n") <= k + 1)
                     .groupBy("h1", "h2").agg(F.min_by("vec", "id").alias("vec"), F.collect_list("id").alias("ids")),
                     "nearest_classes")
    learned = classes.orderBy("h1", "h2").limit(sample).select("vec").toPandas()
    rng = np.random.default_rng(seed)
    unit = _matrix(learned["vec"])
    forest = spark.sparkContext.broadcast([Tree.grow(unit, leaf, rng) for _ in range(trees)])
    chunks = max(1, round(classes.count() / len(learned) * leaf / CHUNK))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                m = _matrix(batch["vec"])
                for number, tree in enumerate(forest.value):
                    yield batch.assign(tree=number, leaf=tree.place(m), chunk=batch["h1"] % chunks)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = [visited_leaves(forest.value, q, visits) for q in _matrix(batch["vec"])]
                rows = np.repeat(np.arange(len(batch)), [len(x) for x in leaves])
                tree, cell = np.array([x for own in leaves for x in own]).T
                for chunk in range(chunks):
                    yield batch.iloc[rows].assign(tree=tree, leaf=cell, chunk=chunk)

    def compare(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"h1": [], "h2": [], "id": [], "score": []}
        if len(found) and len(asked):
            m, members = _matrix(found["vec"]), found["ids"].to_numpy()
            first = np.array([min(x) for x in members])
            for part in range(0, len(asked), 256):
                own = asked.iloc[part:part + 256]
                for h1, h2, scores in zip(own["h1"], own["h2"], _matrix(own["vec"]) @ m.T):
                    order = np.lexsort((first, -scores))[:k + 1]
                    for i in order:
                        for member in members[i]:
                            out["h1"].append(h1)
                            out["h2"].append(h2)
                            out["id"].append(member)
                            out["score"].append(min(1.0, max(-1.0, scores[i])))
        return pd.DataFrame(out).astype({"h1": "int64", "h2": "int64", "id": "int64", "score": "float64"})

    at = "tree int, leaf long, chunk long"
    queries = ids.where(is_query(F.col("id")))
    placed = classes.select("h1", "vec", "ids").mapInPandas(place, f"h1 long, vec array<double>, ids array<long>, {at}")
    asked = queries.groupBy("h1", "h2").agg(F.min_by("vec", "id").alias("vec")).mapInPandas(
        visit, f"h1 long, h2 long, vec array<double>, {at}")
    cell = ["tree", "leaf", "chunk"]
    pairs = (placed.groupBy(*cell).cogroup(asked.groupBy(*cell))
             .applyInPandas(compare, "h1 long, h2 long, id long, score double")
             .groupBy("h1", "h2", "id").agg(F.max("score").alias("score")))
    by_vector = Window.partitionBy("h1", "h2").orderBy(F.desc("score"), "id")
    best = pairs.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1).drop("n")
    results = (queries.select(F.col("id").alias("query_id"), "h1", "h2").join(best, ["h1", "h2"])
               .where("id != query_id").groupBy("query_id", "id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every embedding whose id is divisible by 50."""
    return nearest(read_table(spark, base_dir, "embeddings"), lambda i: i % 50 == 0)
