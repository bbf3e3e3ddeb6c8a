"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Unit vectors are cut into two halves, each with its own codebook; a cell is a pair of
codes.  A query visits cells by the sum of its two centroid distances, found in order with
a heap, until they hold enough vectors (Babenko and Lempitsky, 2012).  Those vectors are
ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlog.session import materialize
from lumenlog.sources.tables import read_table

#: Vectors that the codebooks are fitted on and the search is tuned with, at most; all
#: vectors are indexed.
MAX_TRAINING_ROWS = 20_000
#: Mean vectors a cell, and codes a half at most.
CELL_ROWS, MAX_CODES = 50, 256
#: Queries visit so many cells that this share of neighbours within the training rows is met.
RECALL, TEST_QUERIES = 0.97, 500
#: Vectors that a task searches at once: those of one large cell or of several.
SHELF_ROWS = 20_000


def fit_codes(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``x`` by Lloyd's k-means from seeded random rows."""
    centres = x[np.random.default_rng(0).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        code = nearest(x, centres)
        count = np.bincount(code, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, code, x)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * x @ centres.T, axis=1)


def unit(rows) -> np.ndarray:
    x = np.stack([np.asarray(r, np.float64) for r in rows])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells in order of ``first[i] + second[j]`` until they hold ``enough`` vectors."""
    a, b = np.argsort(first), np.argsort(second)
    heap, found, cells = [(first[a[0]] + second[b[0]], 0, 0)], 0, []
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if sizes[cell]:
            cells.append(cell)
            found += int(sizes[cell])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def needed_share(x: np.ndarray, apart: np.ndarray, k: int) -> float:
    """The share of all vectors that queries must look at to find ``RECALL`` of their nearest.

    Measured on the unit vectors ``x``, of which the first ones serve as queries too;
    ``apart[i, j]`` is how far the cell of vector j is from query i in the order of the visit."""
    if len(x) < 2:
        return 1.0
    near = x[:len(apart)] @ x.T
    np.fill_diagonal(near, -np.inf)
    best = np.argpartition(-near, min(k, len(x) - 1) - 1, axis=1)[:, :min(k, len(x) - 1)]
    visited = [(own[:, None] <= own[found]).mean(axis=0) for own, found in zip(apart, best)]
    return float(np.quantile(np.concatenate(visited), RECALL))


def _best_on_shelf(k: int):
    def run(key: tuple, queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or entries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, ids = np.stack(entries["embedding"]).astype(float), entries["vec_id"].to_numpy()
        cells, cell = np.unique(entries["cell"], return_inverse=True)
        length, out = np.linalg.norm(x, axis=1), []
        for at in range(0, len(queries), 500):
            some = queries.iloc[at:at + 500]
            q = np.stack(some["embedding"]).astype(float)
            near = (q @ x.T) / length
            near[some["query_id"].to_numpy()[:, None] == ids] = -np.inf
            near[~np.stack([np.isin(cells, visited) for visited in some["visited"]])[:, cell]] = -np.inf
            bar = np.partition(near, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
            # Rounding differs between products of whole matrices, so rows near the bar stay
            # and each pair's cosine is worked out by itself.
            row, col = np.nonzero((near >= bar[:, None] - 1e-9 * (1 + np.abs(bar[:, None]))) & np.isfinite(near))
            exact = (q[row] * x[col]).sum(axis=1) / (np.sqrt((q[row] ** 2).sum(axis=1)) * np.sqrt((x[col] ** 2).sum(axis=1)))
            out.append(pd.DataFrame({"query_id": some["query_id"].to_numpy()[row], "vec_id": ids[col], "score": exact}))
        found = pd.concat(out).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` found nearest to
    each id of ``queries``, without the rows of the query's own id.

    Both hold vec_id and embedding; other columns are ignored.  Vectors that are null,
    empty, zero, or hold null or non-finite numbers take no part.  Ties go to the smaller
    vec_id.  An id that ``queries`` holds more than once is searched once, with its smallest
    embedding.  An empty table gives no rows.

    How much of the table a query looks at follows from the vectors: little if they form
    clusters, half of it or more if they hardly do."""
    spark = vectors.sparkSession
    finite = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == math.inf))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select("vec_id", "embedding").where(usable)
    # Of equal vectors only the first k + 1 ids can be among the k nearest of any query, and
    # of an id's repeated rows only k.
    ids, again = Window.partitionBy("embedding").orderBy("vec_id"), Window.partitionBy("embedding", "vec_id").orderBy("vec_id")
    rows = materialize(rows.withColumn("id", F.dense_rank().over(ids)).withColumn("copy", F.row_number().over(again))
                       .where((F.col("id") <= k + 1) & (F.col("copy") <= k)).drop("id", "copy"))

    known = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_TRAINING_ROWS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = unit(sample["embedding"])
    half = x.shape[1] // 2
    codes = int(np.clip(round(math.sqrt(known / CELL_ROWS)), 1, MAX_CODES))
    books = fit_codes(x[:, :half], codes), fit_codes(x[:, half:], codes)

    def cells_of(u: np.ndarray) -> np.ndarray:
        return nearest(u[:, :half], books[0]) * len(books[1]) + nearest(u[:, half:], books[1])

    def code_distances(u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(((part ** 2).sum(axis=1)[:, None] - 2 * part @ book.T + (book ** 2).sum(axis=1))
                     for part, book in ((u[:, :half], books[0]), (u[:, half:], books[1])))

    first, second = code_distances(x[:TEST_QUERIES])
    in_sample = cells_of(x)
    share = needed_share(x, first[:, in_sample // len(books[1])] + second[:, in_sample % len(books[1])], k)
    enough = math.ceil(share * known)

    @F.pandas_udf("int")
    def cell(embedding: pd.Series) -> pd.Series:
        return pd.Series(cells_of(unit(embedding)) if len(embedding) else [], dtype="int32")

    entries = rows.withColumn("cell", cell("embedding"))
    counted = entries.groupBy("cell").count().toPandas()  # a row for each of the cells at most
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    sizes[counted["cell"]] = counted["count"]
    # Cells stand on shelves in order; a large cell goes over several, its vectors spread by id.
    before = np.cumsum(sizes) - sizes

    @F.pandas_udf("int")
    def shelf(cell: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series((before[cell] + spread.to_numpy() % sizes[cell]) // SHELF_ROWS, dtype="int32")

    @F.pandas_udf("array<array<int>>")
    def visits(embedding: pd.Series) -> pd.Series:
        """For each shelf to visit, its number and then the cells to look at."""
        out = []
        for a, b in zip(*code_distances(unit(embedding))) if len(embedding) else []:
            shelves: dict[int, list[int]] = {}
            for c in visited_cells(a, b, sizes, enough):
                for s in range(before[c] // SHELF_ROWS, (before[c] + sizes[c] - 1) // SHELF_ROWS + 1):
                    shelves.setdefault(int(s), [int(s)]).append(c)
            out.append(list(shelves.values()))
        return pd.Series(out, dtype=object)

    asked = queries.select("vec_id", "embedding").where(usable).groupBy(F.col("vec_id").alias("query_id")) \
        .agg(F.min("embedding").alias("embedding")) \
        .select("query_id", "embedding", F.explode(visits("embedding")).alias("visit")) \
        .select("query_id", "embedding", F.col("visit")[0].alias("shelf"), F.slice("visit", 2, F.size("visit") - 1).alias("visited"))
    stored = entries.withColumn("shelf", shelf("cell", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))))
    found = asked.groupBy("shelf").cogroup(stored.groupBy("shelf")) \
        .applyInPandas(_best_on_shelf(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding, by id."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
