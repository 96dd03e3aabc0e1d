"""Which documents repeat passages of a benchmark.

A positional inverted index of the documents is written as a table: one row
per segment (a run of documents that one task read) and term, with the term's
word positions.  Test passages are looked up in it by intersecting
offset-adjusted position lists, beginning with each passage's rarest term.
Segments have a bounded number of words, so common terms are spread over many
rows, and a document never crosses a segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.llm.texts import alphanumeric_words, list_array, saved, small_batches, text_bytes
from flatlog.sources.logs import read_table

#: Consecutive words of a test item that count as one of its passages.
PASSAGE_WORDS = 13
#: A passage also matches nearby when its rarest terms lie this close together.
NEAR_TERMS, NEAR_WORDS = 5, 32
#: Words in one segment of the index.
SEGMENT_WORDS = 2_000_000
#: Test words that are searched for at once.
BLOCK_WORDS = 1_000_000

POSTINGS = "segment long, term binary, positions array<int>, doc_ids array<long>, doc_words array<int>"
MATCHES = "segment long, at int, doc_id long, n_words long, hits array<int>, items array<string>, near_items array<string>"

_SHIFT = np.int64(32)


def test_words(items: DataFrame) -> DataFrame:
    """The items with their words; items without a word are left out."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [alphanumeric_words(t or b"") for t in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(words, pa.list_(pa.binary()))], ["item_id", "words"])

    return (items.select(F.col("item_id").cast("string"), "text")
            .mapInArrow(split, "item_id string, words array<binary>").filter(F.size("words") > 0))


def index_positions(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """The positional index of all terms of ``docs``.

    Each segment also has a row without a term that lists its documents: ids,
    numbers of words, and first positions.  ``NEAR_WORDS`` unused positions
    follow each document, so no match reaches into the next one.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        numbers: dict[bytes, int] = {}
        found, ids, lengths, starts, end = [], [], [], [], 0

        def segment_rows() -> Iterator[pa.RecordBatch]:
            kinds, places = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in zip(*found)) if found else (np.zeros(0, np.int32),) * 2
            order = np.argsort(kinds, kind="stable")
            kinds, places = kinds[order], places[order]
            cuts = np.flatnonzero(np.diff(kinds, prepend=-1))
            names = list(numbers)
            yield pa.RecordBatch.from_arrays([
                pa.array([segment]), pa.array([None], pa.binary()), list_array([np.array(starts, np.int32)], pa.int32()),
                pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int32()))], _names(POSTINGS))
            for low in range(0, len(cuts), 10_000):
                part = cuts[low:low + 10_000]
                stop = cuts[low + 10_000] if low + 10_000 < len(cuts) else len(kinds)
                lists = pa.ListArray.from_arrays(pa.array(np.append(part, stop) - part[0], pa.int32()), pa.array(places[part[0]:stop], pa.int32()))
                none = pa.nulls(len(part), pa.list_(pa.int64())), pa.nulls(len(part), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(part), segment)), pa.array([names[k] for k in kinds[part]], pa.binary()), lists, *none], _names(POSTINGS))

        for batch in small_batches(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"])):
                words = alphanumeric_words(text or b"")
                if end and end + len(words) > segment_words:
                    yield from segment_rows()
                    segment, end = segment + 1, 0
                    numbers = {}
                    found, ids, lengths, starts = [], [], [], []
                for w in set(words):
                    numbers.setdefault(w, len(numbers))
                if words:
                    kinds = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                    found.append((kinds, np.arange(end, end + len(words), dtype=np.int32)))
                ids.append(doc_id)
                lengths.append(len(words))
                starts.append(end)
                end += len(words) + NEAR_WORDS
        if ids:
            yield from segment_rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, POSTINGS)


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _passages(items: list[list[int]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: the term numbers of all passages, and the item of each."""
    parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for k, terms in enumerate(items):
        size = min(PASSAGE_WORDS, len(terms))
        rows = np.lib.stride_tricks.sliding_window_view(np.array(terms, np.int64), size)
        parts.setdefault(size, []).append((rows, np.full(len(rows), k)))
    return {size: tuple(np.concatenate(x) for x in zip(*found)) for size, found in parts.items()}


def phrase_starts(keys: np.ndarray, counts: np.ndarray, phrases: np.ndarray, most: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Where each phrase (a row of term numbers) occurs: phrase numbers and positions.

    ``keys`` holds term number and position of each posting in one sorted
    integer; ``counts`` is the number of postings of each term.
    """
    first = np.concatenate([[0], np.cumsum(counts)])
    rarity = counts[phrases]
    alive = np.flatnonzero(rarity.min(axis=1) > 0)
    order = np.argsort(rarity[alive], axis=1, kind="stable")
    rarest = phrases[alive, order[:, 0]]
    totals, out, low = np.cumsum(counts[rarest]), [], 0
    while low < len(alive):
        high = max(low + 1, int(np.searchsorted(totals, (totals[low - 1] if low else 0) + most, "right")))
        n = counts[rarest[low:high]]
        row = np.repeat(np.arange(low, high), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        start = (keys[first[rarest[row]] + nth] & 0xFFFFFFFF) - order[row, 0]
        keep = start >= 0
        row, start = row[keep], start[keep]
        for k in range(1, phrases.shape[1]):
            offset = order[row, k]
            want = (phrases[alive[row], offset] << _SHIFT) + start + offset
            at = np.searchsorted(keys, want)
            keep = keys[np.minimum(at, len(keys) - 1)] == want
            row, start = row[keep], start[keep]
        out.append((alive[row], start))
        low = high
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2


def near_sets(items: list[list[int]], by_rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``NEAR_TERMS`` rarest different terms of all passages, rarest first, and the item of each.

    ``by_rarity`` lists all term numbers, rarest first.  Rows of passages with
    fewer terms end in -1; an item has each row once.
    """
    places, names = np.empty_like(by_rarity), np.append(by_rarity, -1)
    places[by_rarity] = np.arange(len(by_rarity))
    sets, owners = [np.zeros((0, NEAR_TERMS), np.int64)], [np.zeros(0, np.int64)]
    for k, terms in enumerate(items):
        rows = np.sort(np.lib.stride_tricks.sliding_window_view(places[terms], min(PASSAGE_WORDS, len(terms))), axis=1)
        rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = len(places)
        rows = np.unique(np.sort(rows, axis=1)[:, :NEAR_TERMS], axis=0)
        sets.append(np.pad(names[rows], ((0, 0), (0, NEAR_TERMS - rows.shape[1])), constant_values=-1))
        owners.append(np.full(len(rows), k))
    return np.concatenate(sets), np.concatenate(owners)


def near_starts(keys: np.ndarray, counts: np.ndarray, sets: np.ndarray, most: int = 4_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Where the first term of a set has all the others within ``NEAR_WORDS``: set numbers and positions."""
    first = np.concatenate([[0], np.cumsum(counts)])
    alive = np.flatnonzero((np.where(sets >= 0, counts[sets], 1) > 0).all(axis=1))
    rarest = sets[alive, 0]
    totals, out, low = np.cumsum(counts[rarest]), [], 0
    while low < len(alive):
        high = max(low + 1, int(np.searchsorted(totals, (totals[low - 1] if low else 0) + most, "right")))
        n = counts[rarest[low:high]]
        row = np.repeat(np.arange(low, high), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        here = keys[first[rarest[row]] + nth] & 0xFFFFFFFF
        for k in range(1, sets.shape[1]):
            term = sets[alive[row], k]
            want = (term << _SHIFT) + here
            at = np.searchsorted(keys, want)
            away = np.minimum(abs(keys[np.minimum(at, len(keys) - 1)] - want), abs(keys[np.maximum(at - 1, 0)] - want))
            keep = (term < 0) | (away < NEAR_WORDS)
            row, here = row[keep], here[keep]
        out.append((alive[row], here))
        low = high
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2


def _search(block: Broadcast) -> Callable[[pa.Table], pa.Table]:
    """A function that finds the block's items in one segment's rows."""
    def search(segment: pa.Table) -> pa.Table:
        item_ids, vocabulary, items, sets, set_owners = block.value
        terms = segment["term"].to_pylist()
        positions = segment["positions"].combine_chunks()
        listing = terms.index(None)
        bounds, flat = positions.offsets.to_numpy(), positions.values.to_numpy(zero_copy_only=False).astype(np.int64)
        starts = flat[bounds[listing]:bounds[listing + 1]]
        ids, lengths = segment["doc_ids"][listing].as_py(), np.array(segment["doc_words"][listing].as_py(), np.int64)
        counts, parts = np.zeros(len(vocabulary), np.int64), []
        for number, k in sorted((vocabulary[t], k) for k, t in enumerate(terms) if t in vocabulary):
            counts[number] = bounds[k + 1] - bounds[k]
            parts.append((np.int64(number) << _SHIFT) + flat[bounds[k]:bounds[k + 1]])
        keys = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        doc_of = lambda at: np.searchsorted(starts, at, "right") - 1

        change, pairs, near = np.zeros(int(starts[-1] + lengths[-1]) + 1, np.int32), set(), set()
        if len(keys):
            for size, (phrases, owners) in _passages(items).items():
                which, at = phrase_starts(keys, counts, phrases)
                np.add.at(change, at, 1)
                np.add.at(change, at + size, -1)
                pairs.update(map(tuple, np.unique(np.stack([doc_of(at), owners[which]], 1), axis=0).tolist()))
            which, at = near_starts(keys, counts, sets)
            near.update(map(tuple, np.unique(np.stack([doc_of(at), set_owners[which]], 1), axis=0).tolist()))
        hit = np.flatnonzero(np.cumsum(change) > 0)
        by_doc = lambda found: _lists(len(ids), ((d, item_ids[k]) for d, k in sorted(found) if item_ids[k] is not None))
        cuts = np.searchsorted(hit, starts)
        hits = [h - s for h, s in zip(np.split(hit, cuts[1:]), starts)]
        return pa.table([
            pa.array(np.full(len(ids), segment["segment"][0].as_py())), pa.array(np.arange(len(ids)), pa.int32()), pa.array(ids, pa.int64()),
            pa.array(lengths), list_array(hits, pa.int32()), by_doc(pairs), by_doc(near)], _names(MATCHES))

    return search


def _lists(n: int, pairs: Iterator[tuple[int, str]]) -> pa.Array:
    rows: list[list[str]] = [[] for _ in range(n)]
    for d, item in pairs:
        rows[d].append(item)
    return pa.array(rows, pa.list_(pa.string()))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document row: ``n_words``, and what it shares with the test ``items``.

    ``hits`` lists the positions of words inside an exact occurrence of a
    passage (``PASSAGE_WORDS`` consecutive words of an item, or a whole
    shorter item); ``items`` the items with such occurrences; ``near_items``
    those with a passage whose rarest terms all lie close together somewhere.
    Terms are ranked by how often all documents have them.

    Null and empty texts have no words and match nothing.  Repeated document
    rows each give a row.  Items that share an id count as one; items without
    an id are matched but not listed.  The index holds every term of the
    documents; all items are looked up in it, in blocks of about
    ``BLOCK_WORDS`` words, each of which reads only its own terms.
    """
    spark = docs.sparkSession
    tests = saved(test_words(items), "test-words")
    total = tests.agg(F.sum(F.size("words"))).first()[0] or 0
    postings = saved(index_positions(docs), "postings")
    blocks, found = -(-total // BLOCK_WORDS) or 1, []
    for k in range(blocks):
        part = tests.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == k)
        rows, words = part.collect(), part.select(F.explode("words").alias("word")).distinct()
        # A block's words are bounded; the row without a term lists a segment's documents.
        words = F.broadcast(words.union(spark.createDataFrame([(None,)], "word binary")))
        lists = saved(postings.join(words, F.col("term").eqNullSafe(F.col("word")), "left_semi"), "looked-up")
        often = {bytes(r.term): r.n for r in lists.filter("term is not null").groupBy("term").agg(F.sum(F.size("positions")).alias("n")).collect()}
        vocabulary: dict[bytes, int] = {}
        items_ = [[vocabulary.setdefault(bytes(w), len(vocabulary)) for w in r.words] for r in rows]
        by_rarity = np.array([vocabulary[w] for w in sorted(vocabulary, key=lambda w: (often.get(w, 0), w))], np.int64)
        block = spark.sparkContext.broadcast(([r.item_id for r in rows], vocabulary, items_, *near_sets(items_, by_rarity)))
        found.append(lists.groupBy("segment").applyInArrow(_search(block), MATCHES))
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionAll(more)
    if blocks > 1:
        matches = matches.groupBy("segment", "at", "doc_id", "n_words").agg(
            *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items")))
    return matches.drop("segment", "at")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: how much of it repeats test items, and whether that is too much.

    A document is contaminated when at least one in twenty of its words lies
    in an exact occurrence of a test passage.
    """
    n_hit = F.size("hits").cast("long")
    return find_passages(docs, items).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(F.array_distinct("items")).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.array_distinct("items")), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of ``documents`` repeats items of ``benchmark``."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
