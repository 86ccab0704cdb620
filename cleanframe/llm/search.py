"""Ranked search: for each query the documents whose terms fit it best, exactly.

A document's score is the inner product of two sparse vectors: the query's
term weights, and for each of the document's terms a saturating function of how
often it occurs and of the document's length. Only terms of the queries matter,
so each document is first reduced to those; corpus statistics come from the
reduced table.

Tasks then search blocks of documents. A block becomes a ball tree: every node
covers its documents' vectors by their centre and a radius around it, which
each term has for itself. (One radius for all terms would mostly consist of terms
that a query doesn't ask for, and rule nothing out.) No document of a node can
score more than the query's product with centre and radius. Nodes are visited
from the highest bound down, until no bound reaches the last of the best
documents found so far. Bounds are floats, rounded up; documents are scored in integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cleanframe.llm.storage import Scratch
from cleanframe.llm.words import Words

# Bytes that stand between terms: ASCII characters other than letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Constants of the score: SATURATION scales how soon further occurrences stop to count, LENGTH_SHARE in percent how
# much a document's length matters.
SATURATION, LENGTH_SHARE = 12, 25
SCALE = 1_000_000_000
# Queries searched at once, documents in a tree and in a leaf, and texts whose terms are found at once.
QUERIES_AT_ONCE = 1000
BLOCK = 8192
LEAF = 64
TEXTS_AT_ONCE = 1000
# Share by which bounds are raised, more than single precision and the sums can lose.
ROUNDING = 1e-6


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of all texts, each occurrence's index among them, and the number of terms of each text."""
    words = Words(pc.ascii_lower(texts), SEPARATORS)
    return *words.coded(), np.diff(words.first)


def _reduce(vocabulary: pa.Array):
    """Reduce documents to their number of terms and the occurrences of terms in ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            distinct, codes, sizes = terms_of(batch.column(1))
            known = pc.fill_null(pc.index_in(distinct, vocabulary), -1).to_numpy(zero_copy_only=False)[codes]
            place = np.repeat(np.arange(len(sizes)), sizes)[known >= 0] * len(vocabulary) + known[known >= 0]
            place, times = np.unique(place, return_counts=True)
            owner, term = np.divmod(place, max(1, len(vocabulary)))
            first = pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(first, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(first, pa.array(times, pa.int32()))], names=["doc_id", "n", "terms", "times"])

    return run


class Vectors:
    """Sparse rows of a matrix."""

    def __init__(self, first: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.first, self.columns, self.values = first, columns, values

    def dot(self, vector: np.ndarray, begin: int = 0, end: int | None = None) -> np.ndarray:
        """The products of rows ``begin`` to ``end`` with ``vector``."""
        first = self.first[begin:len(self.first) if end is None else end + 1]
        part = slice(first[0], first[-1])
        total = np.concatenate(([0], np.cumsum(vector[self.columns[part]] * self.values[part])))
        return np.diff(total[first - first[0]])

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.first)[rows]
        first = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(self.first[rows] - first[:-1], sizes) + np.arange(first[-1])
        return Vectors(first, self.columns[at], self.values[at])


class BallTree:
    """A binary tree over sparse vectors; node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``order`` holds the vectors' indices leaf by leaf, and each node covers the
    range ``begin`` to ``end`` of it. ``centres`` holds the nodes' mean vectors and
    ``radii`` how far any vector goes beyond them, for each term by itself.
    """

    def __init__(self, vectors: Vectors, width: int):
        count = len(vectors.first) - 1
        levels = max(0, math.ceil(math.log2(max(1, count / LEAF))))
        self.inner = (1 << levels) - 1
        self.begin, self.end = np.zeros(2 * self.inner + 1, int), np.zeros(2 * self.inner + 1, int)
        self.order, self.end[0] = np.arange(count), count
        for node in range(self.inner):
            begin, end = self.begin[node], self.end[node]
            middle = (begin + end) // 2
            if end - begin > 1:
                rows = self.order[begin:end]
                self.order[begin:end] = rows[np.argsort(self._sides(vectors.take(rows), width), kind="stable")]
            self.begin[2 * node + 1:2 * node + 3], self.end[2 * node + 1:2 * node + 3] = (begin, middle), (middle, end)
        self.centres = np.zeros((len(self.begin), width), np.float32)
        self.radii = np.zeros((len(self.begin), width), np.float32)
        for node in reversed(range(len(self.begin))):
            if node < self.inner:
                children = slice(2 * node + 1, 2 * node + 3)
                sizes = self.end[children] - self.begin[children]
                centre = sizes @ self.centres[children] / max(1, sizes.sum())
                farthest = (self.centres[children].astype(float) + self.radii[children]).max(axis=0)
            else:
                part = vectors.take(self.order[self.begin[node]:self.end[node]])
                centre = np.bincount(part.columns, part.values, width) / max(1, len(part.first) - 1)
                farthest = np.zeros(width)
                np.maximum.at(farthest, part.columns, part.values)
            self.centres[node] = centre
            # Rounded up, so that centre and radius together never fall short of a vector.
            self.radii[node] = np.maximum(0, farthest * (1 + ROUNDING) - self.centres[node])

    @staticmethod
    def _sides(vectors: Vectors, width: int) -> np.ndarray:
        """How much nearer each vector is to one of two distant vectors than to the other."""
        def dense(row: int) -> np.ndarray:
            part = slice(vectors.first[row], vectors.first[row + 1])
            return np.bincount(vectors.columns[part], vectors.values[part], width)

        def distances(point: np.ndarray) -> np.ndarray:
            return squares - 2 * vectors.dot(point)

        squares = Vectors(vectors.first, vectors.columns, np.square(vectors.values, dtype=float)).dot(np.ones(width))
        one = dense(int(np.argmax(distances(np.bincount(vectors.columns, vectors.values, width) / len(squares)))))
        other = dense(int(np.argmax(distances(one))))
        return vectors.dot(other - one)

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """For each node a number that no vector's product with ``query`` exceeds."""
        used = np.flatnonzero(query)
        amounts = query[used].astype(float)
        return (self.centres[:, used] @ amounts + self.radii[:, used] @ amounts) * (1 + ROUNDING)


def search_block(ids: np.ndarray, vectors: Vectors, queries: list[np.ndarray], weights: np.ndarray, found: list[list], top: int) -> int:
    """Add a block's documents to the best of each query.

    ``vectors`` holds integers, ``queries`` how often each term occurs in a query,
    and ``found`` for each query a heap of ``(score, -doc_id)``, which keeps the
    ``top`` best. Returns how many documents were scored.
    """
    weighted = Vectors(vectors.first, vectors.columns, vectors.values * weights[vectors.columns])
    tree = BallTree(weighted, len(weights))
    leaves, scored = weighted.take(tree.order), 0
    ids = ids[tree.order]
    for query, best in zip(queries, found):
        bounds = tree.bounds(query)
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < (best[0][0] if len(best) == top else 1):
                break
            if node < tree.inner:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            begin, end = tree.begin[node], tree.end[node]
            scores = leaves.dot(query, begin, end)
            scored += end - begin
            least = best[0][0] if len(best) == top else 1
            for i in np.flatnonzero(scores >= least):
                entry = (int(scores[i]), -int(ids[begin + i]))
                if len(best) < top:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
    return scored


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, top: int):
    """The best documents of a partition for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list] = [[] for _ in queries]
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            sizes = batch.column(1).to_numpy()
            columns, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            first = np.concatenate(([0], np.cumsum(pc.list_value_length(batch.column(2)).to_numpy())))
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // max(1, terms)
            values = SCALE * times // (1000 * times + SATURATION * np.repeat(length, np.diff(first)))
            search_block(batch.column(0).to_numpy(), Vectors(first, columns, values), queries, weights, found, top)
        rows = [(number, -minus_id, score) for number, best in enumerate(found) for score, minus_id in best]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))],
                names=["query", "doc_id", "score"])

    return run


def _search_queries(documents: DataFrame, queries: list[tuple], item_type: str, top: int, scratch: Scratch) -> DataFrame:
    """Search one bounded block of queries, pairs of an item id and a text."""
    distinct, codes, sizes = terms_of(pa.array([text for _, text in queries], pa.string()))
    vocabulary = distinct.cast(pa.large_binary())
    counts = [np.bincount(part, minlength=len(vocabulary)) for part in np.split(codes, np.cumsum(sizes)[:-1])]
    reduced = scratch.save(documents.select("doc_id", "text").mapInArrow(
        _reduce(vocabulary), "doc_id bigint, n bigint, terms array<int>, times array<int>"), "terms")
    total = reduced.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    hits = reduced.where("size(terms) > 0").mapInArrow(
        _search(counts, weights, total["documents"], total["terms"], top), "query int, doc_id bigint, score bigint")
    best = W.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    items = documents.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], f"query int, item_id {item_type}")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))


def search_documents(documents: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """Rank all documents for each query and return the best.

    Args:
        documents: needs ``doc_id`` (bigint, unique) and ``text``; other columns are ignored.
        queries: needs ``item_id`` and ``text``. They are searched in blocks of about ``QUERIES_AT_ONCE``,
            so any number is possible, with one pass over the documents for each block.
        top: documents per query.

    Terms are runs of ASCII letters, digits and all other non-ASCII characters;
    only A-Z are lower-cased. A term that many documents hold weighs little, and
    one that no document holds counts for nothing.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` for documents
    with a score above 0; of equal scores the smaller ``doc_id`` comes first. Null
    and empty texts hold no terms: such a document is never found, and such a
    query finds nothing. Repeated queries are answered each. An empty table of
    documents or queries gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "search")
    item_type = queries.schema["item_id"].dataType.simpleString()
    blocks = queries.count() // QUERIES_AT_ONCE + 1
    results = []
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r["item_id"], r["text"]) for r in part.select("item_id", "text").collect()]
        if rows:
            results.append(_search_queries(documents, rows, item_type, top, scratch))
    if not results:
        return documents.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    found = results[0]
    for other in results[1:]:
        found = found.unionByName(other)
    return found
