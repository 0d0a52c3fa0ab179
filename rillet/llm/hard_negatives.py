"""Hard negatives for contrastive training, found exactly with cover trees.

For an anchor, a positive is a close vector of its own label, and a hard negative
one of another label that scores somewhat less than a positive. Scores are inner
products. Every vector gets one more component that makes all equally long, so
that the distance to an anchor tells the inner product and cover trees apply.

Vectors are dealt into trees and anchors into groups, both of bounded size, and
each pair of the two is one task's work. In a tree, every node covers its vectors
by a ball, and balls shrink from level to level. The radius bounds the inner
products below a node. The search opens the most promising node first, skips
nodes outside the wanted scores, and computes the scores in the leaves exactly.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.stored import stored

# Most vectors in a tree and anchors in a group, on average. Smaller tables make
# a tree for every core, of no fewer vectors than the last number.
MOST_VECTORS, MOST_ANCHORS, FEWEST_VECTORS = 50_000, 50_000, 1_000
LEAF_VECTORS = 1024
# A level's balls are at most so large a part of the ball above, or as small as so many can be.
SHRINK, MOST_CHILDREN = 0.7, 16
# Scores below this are exact in double precision.
EXACT = 1 << 53

FOUND_SCHEMA = "anchor_id long, low long, high long, vec_id long, score long"


class CoverTree:
    """Whole-number vectors with their ids and labels, in the order of the tree's leaves."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.square = float(squares.max(initial=0))
        self._equally_long = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.children: list[list[int]] = []
        self.spans: list[tuple[int, int]] = []
        centres, self.radii, self._order = [], [], []
        self._centres = centres
        if len(vectors):
            everything = np.arange(len(vectors))
            self._add(everything, 0, self._distances(0, everything))
        order = np.concatenate([np.zeros(0, np.int64), *self._order])
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.centres, self.radii = vectors[centres], np.array(self.radii)
        del self._equally_long, self._order, self._centres

    def _distances(self, centre: int, members: np.ndarray) -> np.ndarray:
        apart = self._equally_long[members] - self._equally_long[centre]
        return np.sqrt(np.einsum("ij,ij->i", apart, apart))

    def _add(self, members: np.ndarray, centre: int, distance: np.ndarray) -> int:
        """Add the node that covers ``members`` and all nodes below it; returns its number."""
        node, radius = len(self.radii), distance.max()
        start = self.spans[-1][1] if self.spans else 0
        self._centres.append(centre)
        self.radii.append(radius)
        self.children.append([])
        self.spans.append((start, start))
        if len(members) <= LEAF_VECTORS or radius == 0:
            self._order.append(members)
            self.spans[node] = (start, start + len(members))
            return node
        # The vector farthest from all centres is the next one, until their balls are small.
        centres, owner, nearest = [centre], np.zeros(len(members), np.int64), distance
        while nearest.max() > SHRINK * radius and len(centres) < MOST_CHILDREN:
            centres.append(int(members[nearest.argmax()]))
            distance = self._distances(centres[-1], members)
            owner[distance < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, distance)
        for i, centre in enumerate(centres):
            mine = owner == i
            self.children[node].append(self._add(members[mine], centre, nearest[mine]))
        return node

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product with ``anchor`` that each node can hold."""
        both = float(anchor @ anchor) + self.square
        apart = np.sqrt(np.maximum(both - 2 * (self.centres @ anchor), 0))
        near, far = np.maximum(apart - self.radii, 0), apart + self.radii
        rounding = 1 + 1e-9 * both
        return (both - far**2) / 2 - rounding, (both - near**2) / 2 + rounding

    def best(self, anchor: np.ndarray, anchor_id: int, label: int, same: bool, k: int, windows: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
        """For each window of scores, the first ``k`` vectors of the same or of another label.

        They are given as ``(-score, id)``, so that their order is the natural one.
        """
        least, greatest = self.bounds(anchor)
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        queue = [(-greatest[0], 0)] if len(greatest) else []
        while queue:
            promise, node = heapq.heappop(queue)
            asking = [
                i for i, (low, high) in enumerate(windows)
                if low <= -promise and least[node] <= high and (len(found[i]) < k or promise <= found[i][-1][0])
            ]
            if not asking:
                continue
            for child in self.children[node]:
                heapq.heappush(queue, (max(promise, -greatest[child]), child))
            start, stop = self.spans[node]
            if start == stop:
                continue
            scores = self.vectors[start:stop] @ anchor
            ids = self.ids[start:stop]
            scores[((self.labels[start:stop] == label) != same) | (ids == anchor_id)] = np.nan
            for i in asking:
                low, high = windows[i]
                if len(found[i]) == k:
                    low = max(low, -found[i][-1][0])
                fits = np.flatnonzero((scores >= low) & (scores <= high))
                if len(fits) > k:
                    fits = fits[scores[fits] >= np.partition(scores[fits], -k)[-k]]
                if len(fits):
                    found[i] = sorted([*found[i], *zip((-scores[fits]).astype(np.int64).tolist(), ids[fits].tolist())])[:k]
        return found


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return rows


def _first_scores(vectors: DataFrame, anchors: DataFrame, sizes: tuple[int, int, int], same: bool, k: int) -> DataFrame:
    """For each of the anchors' score windows, the first ``k`` vectors of the same or of other labels."""
    trees, groups, width = sizes
    deal = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = vectors.withColumn("tree", deal(trees)).withColumn("group", every(groups))
    asking = anchors.select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own"), F.col("vector").alias("anchor"), "windows", deal(groups).alias("group"))
    right = asking.withColumn("tree", every(trees))

    def search(_, members: pa.Table, asked: pa.Table) -> pa.Table:
        tree = CoverTree(matrix(members["vector"], width), members["vec_id"].to_numpy(), members["label"].to_numpy())
        rows = []
        columns = (asked["anchor_id"].to_pylist(), asked["own"].to_pylist(), matrix(asked["anchor"], width), asked["windows"])
        for anchor_id, label, anchor, windows in zip(*columns):
            windows = [(window["low"], window["high"]) for window in windows.as_py()]
            for window, best in zip(windows, tree.best(anchor, anchor_id, label, same, k, windows)):
                rows += [(anchor_id, *window, vec_id, -score) for score, vec_id in best]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "low", "high", "vec_id", "score"])

    found = left.groupBy("tree", "group").cogroup(right.groupBy("tree", "group")).applyInArrow(search, FOUND_SCHEMA)
    order = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id label vector`` of the rows that can take part, as whole numbers."""
    finite = "forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    known = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    rows = known.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    return rows.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < EXACT)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Per anchor and positive, the first ``negatives`` vectors of other labels within a window of scores.

    Reads ``vec_id``, ``label`` and ``embedding`` and ignores other columns; ``is_anchor``
    is a condition on ``vec_id``. Components are multiplied by ``scale`` and rounded
    down. A vector's score is its inner product with the anchor. Higher scores come
    first, then smaller ids. The positives are the first other vectors of the anchor's
    label. Negatives score from ``low`` to ``high`` percent of the positive.

    Rows with a null anywhere, or a component that is not finite, take no part, nor
    do those too long for exact scores (a squared length of 2**53). Of rows that share
    an id only the smallest counts, by label and then vector. Shorter vectors are
    filled up with zeros. Anchors without a positive or a negative give no rows.
    """
    rows = stored(usable_vectors(vectors, scale), "vectors")
    anchors = rows.where(is_anchor)
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    per_tree = min(max(count // rows.sparkSession.sparkContext.defaultParallelism, FEWEST_VECTORS), MOST_VECTORS)
    sizes = (count // per_tree + 1, anchors.count() // MOST_ANCHORS + 1, width)

    all_scores = F.array(F.struct(F.lit(-EXACT).alias("low"), F.lit(EXACT).alias("high")))
    near = _first_scores(rows, anchors.withColumn("windows", all_scores), sizes, True, positives)
    hundredth = lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))  # rounded down
    score = F.col("score")
    near = stored(
        near.select("anchor_id", F.col("vec_id").alias("positive_id"), score.alias("positive_score"),
                    (-hundredth(-low * score)).alias("low"), hundredth(high * score).alias("high")).where("low <= high"),
        "positives",
    )
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    found = _first_scores(rows, anchors.join(windows, "vec_id"), sizes, False, negatives)
    return near.join(found, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
