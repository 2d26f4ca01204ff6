"""Hard negatives for contrastive training: close vectors that have another label.

Vectors are searched through an inverted multi-index.  Each half of the vector has a
codebook of its own, fitted to a bounded sample; every row lies in the cell of its two
nearest codewords, and each codeword knows the distance of its farthest row.  So the score
(inner product) of a query with any row of a cell is at most the sum of two half-scores:
half query times codeword, plus the length of the half query times that distance.

A query visits cells by falling sum, which a heap finds without listing all cells.  After
the first few cells it knows a score that its results reach at least; it then visits the
cells that could still hold a better row, and no others.  Results are therefore exact.
How many cells that leaves depends on the data: clustered vectors need few, vectors that
point everywhere need nearly all.

Cells meet their queries in pieces of bounded size.  Of rows with equal vector and label,
only as many as a result can hold are searched: the others would come after them.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

#: Rows that the codebooks are fitted to, at most; all rows are searched.
SAMPLE = 20_000
#: Cells hold about this many rows, and pieces of larger cells too.
ROWS_PER_CELL = 10_000
MOST_CODES = 64
#: Cells that a query visits before it knows what score to reach.
FIRST_CELLS = 2
#: Queries that meet a piece of a cell at once.
QUERIES_PER_LOT = 20_000
#: Queries whose cells one task looks up.
QUERIES_PER_TASK = 500
#: Visits that are passed on at once.
VISITS = 10_000
#: Scores worked out at once.
SCORES = 1 << 21


def _matrix(vectors: pa.ChunkedArray | pd.Series) -> np.ndarray:
    rows = vectors.to_pylist() if isinstance(vectors, pa.ChunkedArray) else list(vectors)
    return np.frombuffer(b"".join(rows)).reshape(len(rows), -1)


def _nearest(half: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row, and the distance to it."""
    code = ((book**2).sum(axis=1) - 2 * half @ book.T).argmin(axis=1)
    return code, np.sqrt(((half - book[code]) ** 2).sum(axis=1))


def _codebook(half: np.ndarray, codes: int, turns: int = 10) -> np.ndarray:
    """Means of ``codes`` groups of similar rows (Lloyd's algorithm from evenly spread rows)."""
    book = half[np.linspace(0, len(half) - 1, codes).astype(int)]
    for _ in range(turns):
        code, _ = _nearest(half, book)
        sizes = np.bincount(code, minlength=codes)
        sums = np.stack([np.bincount(code, column, codes) for column in half.T], axis=1) if half.shape[1] else book
        book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
    return book


@dataclass
class Cells:
    """What bounds the scores in each cell, and how many pieces of rows it has."""

    books: list[np.ndarray]
    radii: list[np.ndarray]
    pieces: np.ndarray

    def visited_by(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Cells that hold rows, with the most that a row in them can score, from the highest on."""
        halves = np.split(query, [self.books[0].shape[1]])
        most = [b @ h + np.linalg.norm(h) * r for h, b, r in zip(halves, self.books, self.radii)]
        first, second = (np.argsort(-m) for m in most)
        codes = len(first)
        heap = [(-most[0][first[0]] - most[1][second[0]], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = int(first[i]) * codes + int(second[j])
            if self.pieces[cell]:
                yield -bound, cell
            for a, b in [(i, j + 1)] + [(i + 1, 0)] * (j == 0):
                if a < codes and b < codes:
                    heapq.heappush(heap, (-most[0][first[a]] - most[1][second[b]], a, b))


def build_index(vectors: DataFrame, dimensions: int, copies: int) -> tuple[DataFrame, Cells]:
    """Rows ``(cell, piece, vec_id, label, vector)`` of an index, and its cells.

    ``vectors`` has ``vec_id``, ``label`` and a binary ``vector`` of doubles.  ``copies`` rows of each vector and label are kept, those with the smallest ids.
    """
    alike = Window.partitionBy("vector", "label").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= copies).drop("copy").checkpoint()
    count = vectors.count()
    sample = _matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["vector"])
    codes = min(MOST_CODES, len(sample), int(np.ceil(np.sqrt(count / ROWS_PER_CELL))) + 1)
    middle = dimensions // 2
    books = [_codebook(half, codes) for half in (sample[:, :middle], sample[:, middle:])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(pa.chunked_array([batch.column("vector")]))
            (a, far_a), (b, far_b) = _nearest(rows[:, :middle], books[0]), _nearest(rows[:, middle:], books[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (a * codes + b, far_a, far_b))],
                                             [*batch.schema.names, "cell", "far0", "far1"])

    placed = vectors.mapInArrow(place, "vec_id long, label long, vector binary, cell long, far0 double, far1 double").checkpoint()
    radii, sizes = [np.zeros(codes), np.zeros(codes)], np.zeros(codes * codes, np.int64)
    for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far0").alias("far0"), F.max("far1").alias("far1")).collect():
        sizes[r["cell"]] = r["n"]
        for half, code in enumerate(divmod(r["cell"], codes)):
            radii[half][code] = max(radii[half][code], r[f"far{half}"])
    pieces = -(-sizes // ROWS_PER_CELL)
    own = F.element_at(F.lit(pieces.tolist()), (F.col("cell") + 1).cast("int"))
    rows = placed.select("cell", F.pmod(F.xxhash64("vec_id"), own).alias("piece"), "vec_id", "label", "vector")
    return rows, Cells(books, radii, pieces)


QUERY = "vec_id long, place int, label long, vector binary, low double, high double"


def _visits(cells: Cells, begin: int, end: int | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each query once for every piece of the cells it visits, from the ``begin``-th cell on."""
    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            asked: list[int] = []
            pieces: list[tuple[int, int]] = []
            for number, (vector, low) in enumerate(zip(_matrix(batch["vector"]), batch["low"].tolist())):
                for turn, (bound, cell) in enumerate(cells.visited_by(vector)):
                    # One more than the bound, for what rounding may have taken from it.
                    if turn == end or bound + 1 < low:
                        break
                    if turn >= begin:
                        pieces += [(cell, piece) for piece in range(cells.pieces[cell])]
                asked += [number] * (len(pieces) - len(asked))
                if pieces and (len(pieces) >= VISITS or number + 1 == len(batch)):
                    cell, piece = np.array(pieces).T
                    yield batch.iloc[asked].assign(cell=cell, piece=piece)
                    asked, pieces = [], []
    return visit


def _best(rows: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("vec_id", "place").orderBy(F.desc("score"), "found")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search(rows: DataFrame, cells: Cells, queries: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows of each query: ``(vec_id, place, found, score, rank)``.

    ``queries`` has ``vec_id`` and ``place`` (its name), ``label``, ``vector`` and the
    window from ``low`` to ``high`` that scores must lie in.  Found rows have the query's
    label, or any other, and never its ``vec_id``.  Equal scores come by ``found``.
    """
    count = queries.count()
    lots, tasks = count // QUERIES_PER_LOT + 1, count // QUERIES_PER_TASK + 1
    rows = rows.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))

    def score(asked: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["vec_id", "place", "found", "score"]
        if not len(asked) or not len(rows):
            return pa.table({n: pa.array([], t) for n, t in zip(names, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))})
        ids, place, label, low, high = (asked.column(c).to_numpy() for c in ("vec_id", "place", "label", "low", "high"))
        found, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        vectors, others = _matrix(asked.column("vector")), _matrix(rows.column("vector")).T
        parts, step = [], max(1, SCORES // len(found))
        for begin in range(0, len(ids), step):
            here = slice(begin, begin + step)
            scores = vectors[here] @ others
            fits = (scores >= low[here, None]) & (scores <= high[here, None])
            fits &= ((label[here, None] == labels) == same_label) & (ids[here, None] != found)
            i, j = np.nonzero(fits)
            order = np.lexsort((found[j], -scores[i, j], i))
            i, j = i[order], j[order]
            top = np.arange(len(i)) - np.searchsorted(i, i) < most
            i, j = i[top], j[top]
            parts.append((ids[here][i], place[here][i], found[j], scores[i, j]))
        return pa.table(dict(zip(names, (np.concatenate(p) for p in zip(*parts)))))

    def visited(asked: DataFrame, begin: int, end: int | None) -> DataFrame:
        asked = asked.repartition(tasks, "vec_id").mapInPandas(_visits(cells, begin, end), QUERY + ", cell long, piece long")
        keys = ["cell", "piece", "lot"]
        asked = asked.withColumn("lot", F.pmod(F.xxhash64("vec_id"), F.lit(lots)).cast("int"))
        return asked.groupBy(keys).cogroup(rows.groupBy(keys)).applyInArrow(score, "vec_id long, place int, found long, score double")

    first = _best(visited(queries, 0, FIRST_CELLS), most).drop("rank").checkpoint()
    reached = first.groupBy("vec_id", "place").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == most)
    certain = queries.join(reached, ["vec_id", "place"], "left").withColumn("low", F.greatest("low", "least"))
    rest = visited(certain.select(queries.columns), FIRST_CELLS, None)
    return _best(first.unionByName(rest), most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels in a window.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a condition on
    it.  A score is the inner product of two vectors whose components were multiplied by
    ``scale`` and rounded down, which is exact below 2**53.  An anchor's positives are the
    ``positives`` best other rows of its label.  Negatives score from ``least`` to ``most``
    percent of the positive's score; a negative positive score leaves none.  Ties go to
    the smaller ``vec_id``.

    Rows with a null label, vector or component, or one that is not finite, take no part.
    A vector shorter than the longest counts as ending in zeros.  A ``vec_id`` stands for
    one row; with several, each is found, and none by another of them.  Returns
    ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite)
    dimensions = usable.agg(F.max(F.size("embedding"))).first()[0] or 0

    @F.arrow_udf("binary")
    def rounded(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy(zero_copy_only=False)
        out = np.zeros((len(embeddings), dimensions))
        out[np.arange(dimensions) < lengths[:, None]] = np.floor(embeddings.flatten().to_numpy().astype(float) * scale)
        return pa.array([row.tobytes() for row in out], pa.binary())

    packed = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           rounded("embedding").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")).checkpoint()
    asks = packed.where("asks")
    kinds = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not dimensions or asks.isEmpty():
        return vectors.sparkSession.createDataFrame([], kinds)
    index = build_index(packed.drop("asks"), dimensions, max(positives + 1, negatives))
    free = [F.lit(0).alias("place"), "label", "vector", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")]
    close = search(*index, asks.select("vec_id", *free), True, positives)
    close = close.select("vec_id", F.col("rank").alias("place"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    window = F.ceil(F.col("positive_score") * least / 100), F.floor(F.col("positive_score") * most / 100)
    wanted = asks.join(close, "vec_id").select(
        "vec_id", "place", "label", "vector", window[0].cast("double").alias("low"), window[1].cast("double").alias("high"))
    found = search(*index, wanted.where("low <= high"), False, negatives)
    return found.join(close, ["vec_id", "place"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
