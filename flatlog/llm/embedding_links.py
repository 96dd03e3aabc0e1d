"""Near-duplicate embeddings, found with a neighbour graph that improves itself.

A first graph links each vector with the closest of those that lie near it
along random directions.  NN-descent then compares every vector with the
neighbours of its neighbours and keeps the closest.  Links that tie what was
compared together stay too, however many closer neighbours a vector has.
Vectors whose whole list passes the threshold are saturated: their lists grow
to everything in their dense region, compared block by block.  To audit the
recall, a fixed number of slightly changed copies is searched along with the
vectors, whatever their number, and the search goes on while too few of them
are linked with their originals or groups still merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlog.llm.components import connected_components
from flatlog.llm.texts import list_array, saved
from flatlog.sources.logs import read_table

#: Cosine from which two vectors are linked.
THRESHOLD = 0.98
#: Neighbours kept per vector, vectors compared at once along a direction, and orders tried per search.
NEIGHBOURS, BLOCK, ORDERS = 8, 256, 6
#: Changed copies that audit a search, their cosine with the originals, and the share that must be found.
#: Links this close to the threshold are the hardest to find, so that share is a lower bound for all links.
COPIES, COPY_COSINE, RECALL = 1000, THRESHOLD + 0.001, 0.98
#: Searches in a row without any progress after which the search fails.
IDLE_SEARCHES = 4

#: ``joins`` marks links that keep together what belongs together, whatever their place in a vector's list.
EDGES = "a long, b long, cosine double, joins boolean"


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


#: What a vector needs to be linked with others.
USABLE = ("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
          " and exists(embedding, x -> x != 0)")


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """One row per distinct usable vector and label: smallest id, how many have it, and its unit ``vector``.

    Vectors that are null, zero, or hold null or non-finite numbers are left
    out, as are those without a label.  Vectors of different lengths get
    different labels, and zeros up to the greatest length.
    """
    distinct = vectors.filter(USABLE).groupBy("label", F.col("embedding").alias("exact")).agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    longest = vectors.filter(USABLE).agg(F.max(F.size("embedding"))).first()[0] or 0
    # dividing by the greatest number first keeps the squares of very small and very large ones in range
    divided = lambda v, by: F.transform(F.array(by), lambda d: F.transform(v, lambda x: x / d))[0]
    scaled = divided(F.col("exact"), F.array_max(F.transform("exact", F.abs)))
    unit = F.transform(F.array(scaled), lambda v: divided(v, F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))))[0]
    label = F.when(F.size("exact") == longest, F.col("label")).otherwise(F.xxhash64("label", F.size("exact")))
    return distinct.select(label.alias("label"), "id", "n", F.concat(unit, F.array_repeat(F.lit(0.0), longest - F.size("exact"))).alias("vector"))


def spanning_links(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """As few links as connect all that the square matrix ``linked`` connects."""
    left, a, b = linked.any(axis=1), [], []
    for start in np.flatnonzero(left).tolist():
        reached = [start] if left[start] else []
        left[start] = False
        for k in reached:
            new = np.flatnonzero(linked[k] & left).tolist()
            left[new] = False
            reached += new
            a += [k] * len(new)
            b += new
    return a, b


def _orders(units: DataFrame, seed: int, first: int) -> DataFrame:
    """Edges from comparing vectors that are next to each other in one random order.

    Vectors are ordered by the signs of random projections, so those in a
    block are on the same side of most random planes.  No edge leads to an id
    below ``first``: copies find vectors, but no vector finds a copy.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"])
            planes = np.random.default_rng([seed, rows.shape[1]]).normal(size=(rows.shape[1], 40))
            code = ((rows @ planes > 0) * (1 << np.arange(40))).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code)], [*batch.schema.names, "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, ids = batch["label"].to_numpy(zero_copy_only=False), batch["id"].to_numpy()
            rows = _matrix(batch["vector"])
            for start in range(0, max(1, len(ids) - BLOCK // 2), BLOCK // 2):
                part = slice(start, start + BLOCK)
                near = rows[part] @ rows[part].T
                near[(labels[part][:, None] != labels[part]) | np.eye(len(near), dtype=bool) | (ids[part] < first)] = -2
                best = np.argsort(-near, axis=1)[:, :NEIGHBOURS]
                a, k = np.repeat(np.arange(len(near)), best.shape[1]), best.ravel()
                keep = near[a, k] > -2
                x, y = spanning_links(np.minimum(near, near.T) >= THRESHOLD)
                a, k, joins = np.append(a[keep], x).astype(int), np.append(k[keep], y).astype(int), np.repeat([False, True], [keep.sum(), len(x)])
                yield pa.RecordBatch.from_arrays([pa.array(ids[part][a]), pa.array(ids[part][k]), pa.array(near[a, k]), pa.array(joins)], ["a", "b", "cosine", "joins"])

    placed = units.select("label", "id", "vector").mapInArrow(place, "label long, id long, vector array<double>, code long")
    spread = placed.repartitionByRange("label", "code", "id").sortWithinPartitions("label", "code", "id")
    return spread.mapInArrow(compare, EDGES)


def _closest(edges: DataFrame) -> DataFrame:
    """The best ``NEIGHBOURS`` edges of each vector, which are ``listed``, and all that join."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return (edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("joins").alias("joins"))
            .withColumn("listed", F.row_number().over(order) <= NEIGHBOURS).filter("listed or joins"))


def descend(graph: DataFrame, units: DataFrame) -> DataFrame:
    """``graph`` after each vector was compared with the neighbours of its neighbours.

    A link found over two other links joins nothing new; any other one may.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, others = _matrix(batch["vector"]), _matrix(batch["other"])
            cosine = np.einsum("ij,ij->i", rows, others)
            joins = (cosine >= THRESHOLD) & ~batch["tied"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(cosine), pa.array(joins)], ["a", "b", "cosine", "joins"])

    step = graph.filter("listed").select("a", "b", (F.col("cosine") >= THRESHOLD).alias("near"))
    further = (step.join(step.toDF("b", "c", "next"), "b").filter("a != c").groupBy("a", F.col("c").alias("b"))
               .agg(F.max(F.col("near") & F.col("next")).alias("tied")).join(step, ["a", "b"], "left_anti"))
    vectors = units.select(F.col("id").alias("a"), "vector")
    pairs = further.join(vectors, "a").join(vectors.toDF("b", "other"), "b").select("a", "b", "tied", "vector", "other")
    return _closest(graph.drop("listed").union(pairs.mapInArrow(compare, EDGES)))


def _dense_counts(dense: DataFrame) -> DataFrame:
    """``id`` and ``links``: vectors linked with it in its dense region, found block by block.

    ``dense`` has ``component``, ``id``, ``n`` and ``vector``.  Each pair of
    blocks is a group of its own, so a region of any size is spread over many tasks.
    """
    def count_pairs(group: pa.Table) -> pa.Table:
        ids, n, rows = group["id"].to_numpy(), group["n"].to_numpy(), _matrix(group["vector"])
        block, same = group["block"].to_numpy(), group["x"][0].as_py() == group["y"][0].as_py()
        left, right = block == group["x"][0].as_py(), block == group["y"][0].as_py()
        linked = rows[left] @ rows[right].T >= THRESHOLD
        if same:
            np.fill_diagonal(linked, False)
            return pa.table({"id": ids, "links": linked @ n})
        return pa.table({"id": np.append(ids[left], ids[right]), "links": np.append(linked @ n[right], n[left] @ linked)})

    sizes = dense.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = dense.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (pairs.select("component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "id", "n", "vector")
            .groupBy("component", "x", "y").applyInArrow(count_pairs, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")))


def count_links(units: DataFrame, graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per distinct vector the number of linked vectors, and the components over all links."""
    links = saved(graph.filter(F.col("cosine") >= THRESHOLD), "links")
    full = links.groupBy("a").count().filter(F.col("count") >= NEIGHBOURS).select(F.col("a").alias("id"))
    groups = connected_components(links.select("a", "b"))
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    # with what is linked to a saturated vector, a region has all of its vectors' links
    full = saved(full.union(both.join(full.withColumnRenamed("id", "b"), "b").select("a")).distinct(), "dense")
    dense = (units.join(full, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    inside = full.select(F.col("id").alias("a")).join(both, "a").join(full.select(F.col("id").alias("b")), "b").select("a", "b")
    single = (both.join(inside, ["a", "b"], "left_anti").join(units.select(F.col("id").alias("b"), "n"), "b")
              .groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links")))
    counts = single.union(_dense_counts(dense)).groupBy("id").agg(F.sum("links").alias("links"))
    return saved(counts, "counts"), groups


def changed_copies(units: DataFrame) -> DataFrame:
    """Copies of up to ``COPIES`` vectors, changed as much as a link allows, with the ``origin`` of each.

    Their ids count down from the smallest id of ``units``.
    """
    chosen = units.orderBy(F.xxhash64("id"), "id").limit(COPIES).select("label", "id", "vector").toArrow()
    if not len(chosen):
        return units.select("*", F.col("id").alias("origin"))
    rows, first = _matrix(chosen["vector"]), units.agg(F.min("id")).first()[0]
    change = np.random.default_rng(0).normal(size=rows.shape)
    change -= np.einsum("ij,ij->i", change, rows)[:, None] * rows
    change /= np.maximum(np.linalg.norm(change, axis=1), 1e-9)[:, None]
    copies = COPY_COSINE * rows + np.sqrt(1 - COPY_COSINE ** 2) * change
    copies /= np.linalg.norm(copies, axis=1)[:, None]
    table = pa.table({"label": chosen["label"], "id": first - 1 - np.arange(len(rows)), "n": np.ones(len(rows), np.int64),
                      "vector": list_array(list(copies), pa.float64()), "origin": chosen["id"]})
    return units.sparkSession.createDataFrame(table)


def recall(graph: DataFrame, copies: DataFrame) -> float:
    """The share of ``copies`` that ``graph`` links with their originals; 1 if there are none.

    A copy with a full list of links counts as found: its dense region is
    compared as a whole.
    """
    links = graph.filter(F.col("cosine") >= THRESHOLD).select(F.col("a").alias("id"), "b")
    found = links.join(copies.select("id", "origin"), "id").groupBy("id").agg(F.max(F.col("b") == F.col("origin")).alias("own"), F.count("*").alias("links"))
    there = copies.count()
    return found.filter(F.col("own") | (F.col("links") >= NEIGHBOURS)).count() / there if there else 1.0


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` (smallest id reachable) and ``kept``.

    Rows that repeat an id are one vector; if they differ, the smallest counts.
    Only vectors of the same label are linked.  Equal vectors are linked
    without a search.  Vectors without a label or direction link with nothing.
    The search ends when no groups merge any more and enough changed copies
    are linked with their originals; it fails if their share stays too low.
    """
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))).alias("one")
    vectors = saved(vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "one.*"), "vectors")
    units = saved(unit_vectors(vectors), "units")
    copies = saved(changed_copies(units), "copies")
    first = units.agg(F.min("id")).first()[0] or 0
    searched = units.union(copies.select(units.columns))
    graph, joined, share, idle = None, None, -1.0, 0
    for search in count():
        for k in range(ORDERS):
            edges = _orders(searched, search * ORDERS + k, first)
            graph = edges if graph is None else graph.select(edges.columns).union(edges)
        graph = saved(_closest(graph), "graph")
        graph = saved(descend(graph, searched), "graph")
        counts, groups = count_links(units, graph.filter(F.col("a") >= first))
        before, joined = joined, groups.filter("node != component").count()  # one more for each merger
        last, share = share, recall(graph, copies)
        if joined in (0, before) and share >= RECALL:
            break
        idle = idle + 1 if joined == before and share <= last else 0
        if idle == IDLE_SEARCHES:
            raise RuntimeError(f"only {share:.2%} of the changed copies were found, and further searches find no more")
    usable = vectors.filter(USABLE)
    found = (usable.join(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id")), ["label", "embedding"])
             .join(units.select("id", "n"), "id").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate ``embeddings``."""
    return link_embeddings(read_table(spark, folder, "embeddings"))
