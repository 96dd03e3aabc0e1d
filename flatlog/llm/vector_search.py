"""Exact search for the vectors with the highest inner products.

The vectors get one more component that makes them all equally long.  The
nearest ones to a query are then those with the highest inner product, and
triangle inequalities hold.  All vectors are indexed in metric trees: a region
around a pivot holds trees of bounded size, a tree holds pages, and a page holds
vectors.  Each is stored with its centre, its covering radius and the distance
from its parent's centre.

A query first searches the tree it belongs to, which tells how near the others
must be, then all regions that can hold nearer vectors.  Pages are read best
first, and stored distances rule out pages and vectors before any distance to
the query is computed.  Nothing is left out: the result equals a full
comparison.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlog.llm.texts import list_array, saved
from flatlog.sources.logs import read_table

#: Components become whole numbers of this many parts.
SCALE = 1024
#: Every vector whose id is divisible by this is a query, and as many results are wanted of each.
EVERY, RESULTS = 100, 10
#: Vectors per pivot region aimed at, the most pivots, and the most vectors per tree and per page.
REGION, PIVOTS, TREE, PAGE = 2048, 256, 16_384, 256
#: Queries searched together in one tree.
QUERIES = 4096
#: Room for rounding in distances, as a share of the vectors' length.
SLACK = 1e-6

HITS = "query_id long, vec_id long, score long"
PAGES = ("region long, tree long, near double, radius double, centre array<double>, ids array<long>, vectors array<long>, "
         "distances array<double>")


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` in whole numbers, one row per id.

    Vectors that are null, empty, or hold null or non-finite numbers take no
    part, nor do rows without an id.  Of rows that repeat an id the one with the
    smallest vector counts.
    """
    usable = F.expr("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return vectors.filter(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a last component that gives all the squared length ``longest``."""
    vectors = vectors.astype(np.float64)
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", vectors, vectors), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def build_pages(region: np.ndarray, ids: np.ndarray, vectors: np.ndarray, longest: float) -> Iterator[dict]:
    """The pages of one tree: vectors dealt to the nearest of some of them, evenly spaced by id, in pages of bounded size."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    points = _lifted(vectors, longest)
    nearest = _distances(points, points[::PAGE]).argmin(axis=1)
    for k in np.unique(nearest):
        members = np.flatnonzero(nearest == k)
        for at in range(0, len(members), PAGE):
            page = members[at:at + PAGE]
            centre = points[page].mean(axis=0)
            far = _distances(points[page], centre[None])[:, 0]
            yield {"near": float(_distances(region[None], centre[None])[0, 0]), "radius": float(far.max()), "centre": centre, "ids": ids[page],
                   "vectors": vectors[page].ravel(), "distances": far}


def search_tree(region: np.ndarray, pages: dict[str, list], queries: np.ndarray, own: np.ndarray, limits: np.ndarray, longest: float) -> tuple[np.ndarray, ...]:
    """Places of queries, ids and scores of the best ``RESULTS`` vectors of each query in one tree.

    ``limits`` are scores below which a query needs no result, and ``own`` the
    ids that it must not get.
    """
    # Sums of doubles are exact up to 2**53; beyond that whole numbers are slower but right.
    number = np.float64 if longest < 2 ** 53 else np.int64
    exact, points = queries.astype(number), np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
    squares = np.einsum("ij,ij->i", points, points)
    slack = SLACK * np.sqrt(longest + 1)

    def reach() -> np.ndarray:
        """The distance up to which each query still needs vectors."""
        return np.sqrt(np.maximum(squares + longest - 2.0 * limits, 0)) + slack

    limits = limits.copy()
    best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    to_region, near, radius = _distances(points, region[None])[:, 0], np.array(pages["near"]), np.array(pages["radius"])
    # A page's distance from the region's centre already bounds its distance from the query.
    close = np.flatnonzero((np.abs(to_region[:, None] - near) - radius <= reach()[:, None]).any(axis=0))
    to_page = _distances(points, np.stack([pages["centre"][k] for k in close])) if len(close) else np.empty((len(points), 0))
    bounds = to_page - radius[close]
    queue = [(float(bound), k) for k, bound in enumerate(bounds.min(axis=0))]
    heapq.heapify(queue)
    while queue:
        k = heapq.heappop(queue)[1]
        open_ = np.flatnonzero(bounds[:, k] <= reach())
        if not len(open_):
            continue
        page, far = close[k], pages["distances"][close[k]]
        low, high = (to_page[open_, k] - reach()[open_]).min(), (to_page[open_, k] + reach()[open_]).max()
        rows = np.flatnonzero((far >= low) & (far <= high))
        ids, vectors = pages["ids"][page][rows], pages["vectors"][page][rows].astype(number)
        scores = exact[open_] @ vectors.T
        q, v = np.nonzero((scores >= limits[open_, None]) & (ids != own[open_, None]))
        best = _best(np.append(best[0], open_[q]), np.append(best[1], ids[v]), np.append(best[2], scores[q, v].astype(np.int64)))
        places, n = np.unique(best[0], return_counts=True)
        last = np.cumsum(n)[n == RESULTS] - 1
        limits[places[n == RESULTS]] = np.maximum(limits[places[n == RESULTS]], best[2][last])
    return best


def _best(places: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first ``RESULTS`` rows of each place by score, ties to smaller ids, in that order."""
    order = np.lexsort((ids, -scores, places))
    places = places[order]
    rank = np.arange(len(places)) - np.searchsorted(places, places)
    order = order[rank < RESULTS]
    return places[rank < RESULTS], ids[order], scores[order]


def index_vectors(rows: DataFrame, pivots: np.ndarray, longest: float) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the ``region`` and ``tree`` of each vector, and the pages of all trees."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _distances(_lifted(_matrix(batch["vector"]), longest), pivots).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest)], ["vec_id", "vector", "region"])

    def build(key: tuple, group: pa.Table) -> pa.Table:
        region, tree = (k.as_py() for k in key)
        pages = build_pages(pivots[region], group["vec_id"].to_numpy(), _matrix(group["vector"]), longest)
        return pa.Table.from_pylist([{"region": region, "tree": tree} | page for page in pages], schema)

    schema = pa.schema([("region", pa.int64()), ("tree", pa.int64()), ("near", pa.float64()), ("radius", pa.float64()), *(
        (name, pa.list_(kind)) for name, kind in (("centre", pa.float64()), ("ids", pa.int64()), ("vectors", pa.int64()), ("distances", pa.float64())))])
    placed = saved(rows.mapInArrow(place, "vec_id long, vector array<long>, region long"), "placed")
    trees = placed.groupBy("region").agg(F.ceil(F.count("*") / TREE).alias("trees"))  # one row per pivot
    placed = placed.join(F.broadcast(trees), "region").withColumn("tree", F.pmod(F.xxhash64("vec_id"), "trees")).drop("trees")
    return placed, saved(placed.groupBy("region", "tree").applyInArrow(build, PAGES), "pages")


def search_pages(pages: DataFrame, queries: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """The best vectors of each query in each tree that it is sent to.

    ``queries`` has ``region``, ``tree``, ``query_id``, ``vector`` and ``limit``.
    The queries of a tree are dealt to blocks of bounded size.
    """
    def search(key: tuple, tree: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(asked):  # no query's hash falls into this block
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        found = {name: tree[name].to_numpy() for name in ("near", "radius", "centre", "ids", "distances")}
        found["vectors"] = [v.reshape(len(ids), -1) for v, ids in zip(tree["vectors"].to_numpy(), found["ids"])]
        own = asked["query_id"].to_numpy()
        place, ids, scores = search_tree(pivots[key[0].as_py()], found, _matrix(asked["vector"]), own, asked["limit"].to_numpy(), longest)
        return pa.table({"query_id": own[place], "vec_id": ids, "score": scores})

    cell = ["region", "tree", "block"]
    blocks = queries.groupBy("region", "tree").agg(F.ceil(F.count("*") / QUERIES).alias("blocks"))
    asked = queries.join(blocks, ["region", "tree"]).withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks")).drop("blocks")
    read = pages.join(blocks, ["region", "tree"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    return read.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(search, HITS)


def top_vectors(vectors: DataFrame) -> DataFrame:
    """The ``RESULTS`` vectors with the highest ``score`` for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    See :func:`whole_vectors` for rows that take no part.  A vector shorter than
    others counts as filled up with zeros.  Ties go to smaller ids.  Inner
    products must fit 64 bits.
    """
    rows = saved(whole_vectors(vectors), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, width, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(squares)).first()
    if not n:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if longest >= 2 ** 62:
        raise ValueError("the vectors are too long for inner products of 64 bits")
    rows = rows.select("vec_id", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))).alias("vector"))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(PIVOTS, -(-n // REGION))).toArrow()
    pivots = _lifted(_matrix(chosen["vector"]), longest)
    placed, pages = index_vectors(rows, pivots, longest)

    queries = placed.filter(F.col("vec_id") % EVERY == 0).withColumnRenamed("vec_id", "query_id")
    lowest = F.lit(-2 ** 63)
    home = saved(search_pages(pages, queries.withColumn("limit", lowest), pivots, longest), "home")
    limits = home.groupBy("query_id").agg(F.when(F.count("*") == RESULTS, F.min("score")).alias("limit"))
    queries = queries.join(limits, "query_id", "left").withColumn("limit", F.coalesce("limit", lowest))

    # At most one row per pivot: how far its region reaches, and how many trees it has.
    regions = pages.groupBy("region").agg(F.max(F.col("near") + F.col("radius")).alias("reach"), (F.max("tree") + 1).alias("trees")).toArrow()
    where, reach = regions["region"].to_numpy(), regions["reach"].to_numpy()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([_matrix(batch["vector"]).astype(np.float64), np.zeros(len(batch))])
            needed = np.sqrt(np.maximum(np.einsum("ij,ij->i", points, points) + longest - 2.0 * batch["limit"].to_numpy(), 0))
            near = _distances(points, pivots[where]) - reach <= needed[:, None] + SLACK * np.sqrt(longest + 1)
            others = list_array([where[n] for n in near], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, others], [*batch.schema.names, "others"])

    names = ["region", "tree", "query_id", "vector", "limit"]
    wide = queries.select(*names).mapInArrow(spread, "region long, tree long, query_id long, vector array<long>, limit long, others array<long>")
    trees = rows.sparkSession.createDataFrame(list(zip(where.tolist(), regions["trees"].to_pylist())), "other long, trees long")
    sent = (wide.withColumn("other", F.explode("others")).join(F.broadcast(trees), "other")
            .withColumn("next", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)))
            .filter("other != region or next != tree").select(F.col("other").alias("region"), F.col("next").alias("tree"), "query_id", "vector", "limit"))
    hits = home.unionByName(search_pages(pages, saved(sent, "queries"), pivots, longest))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= RESULTS).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The closest vectors of every hundredth row of ``embeddings``."""
    return top_vectors(read_table(spark, folder, "embeddings"))
