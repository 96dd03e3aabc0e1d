"""Groups of documents that are copies or near copies of each other.

Two documents are linked when their sets of five-word shingles are at least
75 % alike (intersection over union).  Candidates come from MinHash tables
with tensored keys: two small collections of part keys are computed per
document, and each table's key is one part of either collection, so 32 parts
serve 256 tables.  Candidates are sorted out by the minhashes that two documents
have in common, and every one that is left is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.llm.components import connected_components
from flatlog.llm.texts import WordHashes, list_array, saved, small_batches, spaced_words, text_bytes
from flatlog.sources.logs import read_table

SHINGLE_WORDS = 5
#: Documents are linked from this share of common shingles on, in percent.
PERCENT = 75
#: Part keys in each of the two collections, and minhashes in a part key.
#: A pair at 75 % is missed with probability 3e-4, one at 80 % with 2e-5.
PARTS, PART_HASHES = 16, 3
#: Common minhashes, of all, below which two documents are not compared; a pair at 75 % has fewer with probability 3e-6.
COMMON_HASHES = 52
#: Documents that share most keys with a document and are compared with it first.
FIRST_HEADS = 3
#: Documents and shingles in one of the blocks that are compared with each other.
BLOCK_ROWS, BLOCK_SHINGLES = 1_000, 1_000_000
#: Marks that sort texts out before a shuffle; 64 make one row, and each task holds all rows (some 16 MB).
MARKS = 1 << 24

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
SKETCH = "doc_id long, n_shingles long, digest binary, parts array<long>, signature binary"


def shingle_set(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles."""
    words = hashes.of(spaced_words(text))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    rolled = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        rolled = rolled * _FACTOR + words[k:len(words) - size + 1 + k]
    return np.unique(rolled)


def _mixers() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(75)
    n = 2 * PARTS * PART_HASHES
    return rng.integers(0, 2**64, n, np.uint64), rng.integers(0, 2**64, n, np.uint64) | np.uint64(1)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: size and digest of its shingle set, its part keys (first collection, then second) and a byte of each minhash."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, (salts, factors) = WordHashes(), _mixers()
        for batch in small_batches(batches, most=1 << 20):
            sets = [shingle_set(t or b"", hashes) for t in text_bytes(batch["text"])]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            parts, signatures = np.zeros((len(sets), 2 * PARTS), np.uint64), np.zeros((len(sets), 2 * PARTS * PART_HASHES), np.uint8)
            if len(full):
                joined, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                for k, (salt, factor) in enumerate(zip(salts, factors)):
                    least = np.minimum.reduceat((joined ^ salt) * factor, starts)
                    parts[full, k // PART_HASHES] = (parts[full, k // PART_HASHES] + least) * _FACTOR
                    signatures[full, k] = (least >> np.uint64(16)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(sizes), pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                list_array(list(parts.view(np.int64)), pa.int64()), pa.array([x.tobytes() for x in signatures], pa.binary())],
                ["doc_id", "n_shingles", "digest", "parts", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH)


def table_keys(distinct: DataFrame) -> DataFrame:
    """``key`` and ``doc_id`` for the MinHash tables in which a document may meet another.

    A table's key can only repeat if both of its parts do, so parts that a
    single document has are left out before they are combined.
    """
    parts = distinct.select("doc_id", F.posexplode("parts").alias("at", "part"))
    repeated = parts.groupBy("part").agg(F.count("*").alias("n")).filter("n > 1").select("part")
    side = lambda first: F.collect_set(F.when((F.col("at") < PARTS) == first, F.col("part")))
    return (parts.join(repeated, "part").groupBy("doc_id").agg(side(True).alias("left"), side(False).alias("right"))
            .select("doc_id", F.explode("left").alias("left"), "right").select("doc_id", "left", F.explode("right").alias("right"))
            .select(F.xxhash64("left", "right").alias("key"), "doc_id"))


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``docs`` whose ``doc_id`` is among ``ids``, and few others, found without a shuffle of ``docs``.

    An id sets one of a fixed number of marks, so what each task holds is
    bounded; the more ids there are, the more others share a mark with one.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    marks = (ids.select(mark.alias("mark")).groupBy(F.shiftright("mark", 6).alias("mark_row"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(mark % 64 as int)))").alias("marks")))
    return (docs.withColumn("mark_row", F.shiftright(mark, 6)).join(F.broadcast(marks), "mark_row")
            .filter(F.getbit("marks", (mark % 64).cast("int")) == 1).select(docs.columns))


def similarities(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are near copies of each other."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, left = WordHashes(), None, None
        for batch in small_batches(batches, "text_b", 2 << 20):
            alike = []
            for a, b in zip(text_bytes(batch["text_a"]), text_bytes(batch["text_b"])):
                if a != last:
                    last, left = a, shingle_set(a, hashes)
                right = shingle_set(b, hashes)
                both = len(np.intersect1d(left, right, assume_unique=True))
                alike.append(100 * both >= PERCENT * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def joining_links(ids: np.ndarray, components: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Near copies among documents of different components, as few links as join the same components.

    Each set outside the most frequent component is counted against all those
    whose size lets them be alike.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[k] for k in order]
    groups = np.unique(components[order], return_inverse=True)[1]
    outside = np.flatnonzero(groups != np.bincount(groups).argmax())
    sizes = np.array([len(s) for s in sets], np.int64)
    ends = np.cumsum(sizes)
    words = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marks, links = np.zeros(words.max() + 1, np.int32), []
    for k in outside:
        size, end = sizes[k], ends[k]
        first, last = np.searchsorted(sizes, -(-size * PERCENT // 100)), int(np.searchsorted(sizes, size * 100 // PERCENT, "right"))
        if (groups[first:last] == groups[k]).all():
            continue
        own = words[end - size:end]
        marks[own] = 1
        begin = ends[first] - sizes[first]
        shared = np.add.reduceat(marks[words[begin:ends[last - 1]]], ends[first:last] - sizes[first:last] - begin)
        marks[own] = 0
        for other in first + np.flatnonzero(100 * shared >= PERCENT * (size + sizes[first:last] - shared)):
            if groups[other] != groups[k]:
                links.append((int(ids[k]), int(ids[other])))
                groups[groups == groups[other]] = groups[k]
    return links


def blocks_to_compare(rows: DataFrame) -> DataFrame:
    """Which documents meet in which task: ``a``, ``low``, ``high``, ``b`` and ``component``.

    ``rows`` has the members (``b``) of each head (``a``), their ``component``
    and ``n_shingles``.  A head's largest component is already one, so its
    blocks only meet those of the other members, of which there are few where
    almost all are tied together.
    """
    need = F.ceil(F.greatest(F.sum("n") / BLOCK_ROWS, F.sum("shingles") / BLOCK_SHINGLES)).cast("int")
    parts = rows.groupBy("a", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = parts.groupBy("a").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    sizes = (parts.join(largest, "a").groupBy("a", "largest", (F.col("component") == F.col("largest")).alias("inner")).agg(need.alias("blocks"))
             .groupBy("a", "largest").agg(F.sum(F.when(F.col("inner"), F.col("blocks"))).alias("inner"), F.sum(F.when(~F.col("inner"), F.col("blocks"))).alias("outer"))
             .filter("outer > 0"))
    inside, number = F.col("component") == F.col("largest"), F.xxhash64("b")
    own = F.when(inside, F.pmod(number, "inner")).otherwise(F.col("inner") + F.pmod(number, "outer"))
    met = F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    return (rows.join(sizes, "a").withColumn("own", own).withColumn("other", F.explode(met))
            .select("a", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), *[c for c in rows.columns if c != "a"]))


def likely_copies(components: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Which documents have enough minhashes in common with one of another component (``signatures``: a column each)."""
    groups = np.unique(components, return_inverse=True)[1]
    found = np.zeros(len(groups), bool)
    for k in np.flatnonzero(groups != np.bincount(groups).argmax()):
        common = (signatures == signatures[:, k:k + 1]).view(np.uint8).sum(0, dtype=np.uint8)
        near = (common >= COMMON_HASHES) & (groups != groups[k])
        if near.any():
            found |= near
            found[k] = True
    return found


def links_within(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between different components among the ``members`` (``b``) of each head (``a``).

    The members of a head are dealt to blocks of bounded size.  Where two blocks
    meet, texts are only fetched for members whose minhashes suggest a link, and
    only links that join components are returned.
    """
    def suggest(group: pa.Table) -> pa.Table:
        signatures = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(group.num_rows, -1)
        found = likely_copies(group["component"].to_numpy(), np.ascontiguousarray(signatures.T))
        return group.select(["a", "low", "high", "b", "component"]).filter(pa.array(found))

    def compare(group: pa.Table) -> pa.Table:
        hashes = WordHashes()
        links = joining_links(group["b"].to_numpy(), group["component"].to_numpy(), [shingle_set(t, hashes) for t in text_bytes(group["text"])])
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    # few bytes can mean much counting, so the blocks keep all partitions
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = ["a", "low", "high"]
    likely = saved(blocks_to_compare(members).repartition(partitions, *block).groupBy(*block)
                   .applyInArrow(suggest, "a long, low long, high long, b long, component long"), "likely")
    return (likely.join(texts.withColumnRenamed("doc_id", "b"), "b").repartition(partitions, *block)
            .groupBy(*block).applyInArrow(compare, "a long, b long"))


def near_copy_components(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Components of the near copies among ``distinct``.

    Two documents that share a table key also share its head, the document of
    the smallest id there.  Each document is first compared with the few heads
    that it shares most keys with, which ties large groups together.  What is
    left are pairs of the same head in different components.
    """
    keys = saved(table_keys(distinct), "keys")
    heads = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    shared = keys.join(heads, "key").groupBy(F.col("doc_id").alias("b"), "a").agg(F.count("*").alias("n"))
    ranked = shared.groupBy("b").agg(F.sort_array(F.collect_list(F.struct("n", "a")), asc=False)["a"].alias("heads"))
    members = saved(ranked.join(distinct.select(F.col("doc_id").alias("b"), "n_shingles", "signature"), "b"), "members")
    wanted = members.select(F.col("b").alias("doc_id"))
    # a semi join would be moved ahead of the marks, and shuffle every text
    texts = saved(likely_among(docs.select(F.col("doc_id").cast("long"), "text"), wanted).join(wanted, "doc_id")
                  .groupBy("doc_id").agg(F.first("text").alias("text")), "texts")
    first = F.slice(F.filter("heads", lambda a: a < F.col("b")), 1, FIRST_HEADS)
    links = saved(similarities(members.select(F.explode(first).alias("a"), "b"), texts), "links")
    groups = connected_components(links)
    placed = saved(members.join(groups.withColumnRenamed("node", "b"), "b", "left").withColumn("component", F.coalesce("component", "b")), "placed")
    more = saved(links_within(placed.select(F.explode("heads").alias("a"), "b", "component", "n_shingles", "signature"), texts), "links")
    return groups if more.isEmpty() else connected_components(links.union(more))


def near_copies(docs: DataFrame) -> DataFrame:
    """Per document row: ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document's own included; ``kept`` marks the document that has it.
    Documents without words (null texts too) are linked with nothing.
    Documents of equal sets are grouped before the search, so any number of
    exact copies costs no more than one.  Rows that repeat a ``doc_id`` each
    give a row and should have the same text.
    """
    all_ = saved(sketches(docs), "sketches")
    classes = saved(all_.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "classes")
    # one row per set of shingles, that of its smallest document
    distinct = all_.join(classes, ["digest", "doc_id"]).select("doc_id", "n_shingles", "parts", "signature").dropDuplicates(["doc_id"])
    groups = near_copy_components(docs, distinct)
    labels = saved(classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .select("digest", F.coalesce("component", "doc_id").alias("component_id")), "labels")
    return (all_.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of copies and near copies among ``documents``."""
    return near_copies(read_table(spark, folder, "documents"))
