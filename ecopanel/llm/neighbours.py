"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and then holds every vector.  A query walks it best
bin first: a priority queue always opens the node whose centre is nearest, until enough
leaves were visited.  How many are enough is calibrated beforehand against exact answers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecopanel.llm.storage import written
from ecopanel.session import ship_package

BRANCHES = 8
SAMPLE_VALUES = 4_000_000
LEAF_ROWS = 250
PART_ROWS = 20_000
QUERY_ROWS = 20_000
TIE = 1e-9


@dataclass
class Tree:
    """Centres of all nodes below the root, and each node's children (empty for leaves)."""

    centres: np.ndarray
    children: list[list[int]]
    top: list[int]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector falls into, always taking the nearest child."""
        at = np.full(len(vectors), -1)
        groups = [(np.arange(len(vectors)), self.top)]
        while groups:
            rows, nodes = groups.pop()
            if not len(rows):
                continue
            best = np.argmax(vectors[rows] @ self.centres[nodes].T, axis=1)
            for i, node in enumerate(nodes):
                inside = rows[best == i]
                if self.children[node]:
                    groups.append((inside, self.children[node]))
                else:
                    at[inside] = node
        return at

    def branches(self) -> np.ndarray:
        """For every node, the top node that it lies under."""
        out = np.zeros(len(self.centres), np.int32)
        open_ = [(node, node) for node in self.top]
        while open_:
            node, top = open_.pop()
            out[node] = top
            open_ += [(child, top) for child in self.children[node]]
        return out

    def best_leaves(self, vector: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves of a best-bin-first walk."""
        near = self.centres @ vector
        queue = [(-near[n], n) for n in self.top]
        heapq.heapify(queue)
        found: list[int] = []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-near[child], child))
            else:
                found.append(node)
        return found


def _centres(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Spherical k-means centres."""
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def fit_tree(vectors: np.ndarray, leaf_rows: float, seed: int = 42) -> Tree:
    """Split unit vectors by k-means until a node holds at most ``leaf_rows`` of them."""
    rng = np.random.default_rng(seed)
    centres: list[np.ndarray] = []
    children: list[list[int]] = []

    def split(rows: np.ndarray) -> list[int]:
        nodes = []
        new = _centres(vectors[rows], min(BRANCHES, len(rows)), rng)
        nearest = np.argmax(vectors[rows] @ new.T, axis=1)
        for i, centre in enumerate(new):
            inside = rows[nearest == i]
            node = len(centres)
            centres.append(centre)
            children.append([])
            nodes.append(node)
            if max(leaf_rows, BRANCHES) < len(inside) < len(rows):
                children[node] = split(inside)
        return nodes

    top = split(np.arange(len(vectors)))
    return Tree(np.array(centres), children, top)


def calibrated_visits(tree: Tree, vectors: np.ndarray, k: int, recall: float) -> int:
    """The fewest leaf visits, doubling from one, that find ``recall`` of the true ``k``
    nearest among ``vectors`` for a part of them."""
    leaf = tree.leaves_of(vectors)
    queries = np.arange(0, len(vectors), max(1, len(vectors) // 200))
    n_leaves = sum(not c for c in tree.children)
    near = vectors[queries] @ vectors.T
    near[np.arange(len(queries)), queries] = -np.inf
    k = min(k, len(vectors) - 1)
    true = np.argpartition(-near, k - 1, axis=1)[:, :k] if k > 0 else np.empty((len(queries), 0), int)
    visits = 1
    while visits < n_leaves:
        found = [
            np.isin(leaf[t], tree.best_leaves(vectors[q], visits)).mean() if k > 0 else 1.0
            for q, t in zip(queries, true)
        ]
        if np.mean(found) >= recall:
            return visits
        visits *= 2
    return n_leaves


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def dealt(asked: DataFrame, placed: DataFrame, n_queries: int) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors of each branch, dealt into groups (branch, part, block) that hold
    about PART_ROWS vectors and QUERY_ROWS queries at most.

    Each query meets every part of its branches once, and each vector every block.
    """
    blocks = max(1, -(-n_queries // QUERY_ROWS))
    parts = F.broadcast(
        placed.groupBy("branch").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    )
    questions = (
        asked.join(parts, "branch")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.pmod(F.xxhash64("query_id", "query"), F.lit(blocks)).cast("int"))
    )
    members = (
        placed.join(parts, "branch")
        .withColumn("part", F.pmod(F.xxhash64("embedding"), F.col("parts")).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    return questions.drop("parts"), members.drop("parts")


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """For each row of ``vectors`` (columns vec_id and embedding) that satisfies ``queries``,
    its ``k`` nearest other rows by cosine.

    Returns query_id, rank (from 1), vec_id and score (the cosine in double precision), ties
    to the smaller vec_id.  Null and zero vectors, and those with null or non-finite
    components, take no part, nor do rows without a vec_id or with another number of
    components than most of the sample.  Equal vectors are held once, with the ids that can
    appear in an answer.  Other columns are ignored; with fewer than two usable rows the
    result is empty.  A query row that is repeated is answered once; rows that share a vec_id
    but not the vector are answered each, and are not in each other's answers.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    # Of equal vectors, only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    held = written(
        usable.withColumn("copy", F.row_number().over(copies))
        .filter(F.col("copy") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")),
        "vectors",
    )
    answer = "query_id long, rank int, vec_id long, score double"
    shape = held.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if shape is None:
        return spark.createDataFrame([], answer)
    held = held.filter(F.size("embedding") == shape["n"])
    sample = (
        held.orderBy(F.xxhash64("embedding"))
        .limit(max(1000, SAMPLE_VALUES // shape["n"]))
        .select("embedding")
        .toArrow()
    )
    fitted = _unit(_matrix(sample["embedding"]))
    tree = fit_tree(fitted, LEAF_ROWS * len(fitted) / shape["count"])
    visits = calibrated_visits(tree, fitted, k, recall)
    branch = tree.branches()
    # Each leaf's number within its branch, and how many leaves a branch has.
    within, n_leaves = np.zeros(len(branch), np.int32), np.zeros(len(branch), np.int32)
    for node, children in enumerate(tree.children):
        if not children:
            within[node] = n_leaves[branch[node]]
            n_leaves[branch[node]] += 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaves_of(_unit(_matrix(batch["embedding"])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(branch[leaf]), pa.array(leaf, pa.int32()), *batch.columns],
                    names=["branch", "leaf", *batch.schema.names],
                )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per query and branch, with one bit for each of the branch's leaves."""
        for batch in batches:
            rows, tops, visited = [], [], []
            for row, query in enumerate(_unit(_matrix(batch["query"])) if batch.num_rows else []):
                leaves = np.array(tree.best_leaves(query, visits))
                for top in np.unique(branch[leaves]):
                    open_ = np.zeros(n_leaves[top], bool)
                    open_[within[leaves[branch[leaves] == top]]] = True
                    rows.append(row)
                    tops.append(top)
                    visited.append(np.packbits(open_).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.take(pa.array(rows, pa.int64())).columns,
                    pa.array(tops, pa.int32()),
                    pa.array(visited, pa.binary()),
                ],
                names=[*batch.schema.names, "branch", "visited"],
            )

    placed = written(
        held.mapInArrow(place, "branch int, leaf int, embedding array<double>, ids array<long>"),
        "leaves",
    )
    # A query's leaves are searched branch by branch, so that each branch answers once.
    asked = usable.filter(queries & (F.size("embedding") == shape["n"])).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")
    )
    asked = asked.distinct().withColumn("query_hash", F.xxhash64("query"))
    walked = asked.mapInArrow(
        walk, "query_id long, query array<double>, query_hash long, branch int, visited binary"
    )
    questions, members = dealt(walked, placed, asked.count())

    def compare(questions: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["query_id", "query_hash", "vec_id", "score"]
        out: list[tuple[int, int, int, float]] = []
        if len(questions) and len(rows):
            q, v = _matrix(questions["query"]), _matrix(rows["embedding"])
            ids = rows["ids"].to_pylist()
            norm = np.sqrt((v * v).sum(axis=1))
            unit = _unit(v)
            leaf, visited = within[rows["leaf"].to_numpy()], questions["visited"].to_pylist()
            asked_by = zip(questions["query_id"].to_pylist(), questions["query_hash"].to_pylist())
            for one, (query_id, query_hash), bits in zip(q, asked_by, visited):
                inside = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8))[leaf])
                if not len(inside):
                    continue
                rough = unit[inside] @ (one / np.linalg.norm(one))
                # One more than k: the query itself may be among them.
                least = np.partition(rough, -min(k + 1, len(rough)))[-min(k + 1, len(rough))]
                near = inside[rough >= least - TIE]
                exact = (v[near] * one).sum(axis=1) / (norm[near] * np.sqrt((one * one).sum()))
                found = [
                    (-score, vec_id)
                    for score, at in zip(exact.tolist(), near.tolist())
                    for vec_id in ids[at]
                    if vec_id != query_id
                ]
                out += [(query_id, query_hash, i, -s) for s, i in heapq.nsmallest(k, found)]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        columns = zip(*out) if out else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    best = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return (
        questions.groupBy("branch", "part", "block")
        .cogroup(members.groupBy("branch", "part", "block"))
        .applyInArrow(compare, "query_id long, query_hash long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
