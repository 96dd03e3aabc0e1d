"""Removal of passages that documents repeat, word for word.

The shortest runs of consecutive sentences that reach a minimum of words are
hashed, from each sentence on and up to each sentence, so they cover every
passage to its end.  Where a run occurs more than once in the collection, its
first occurrence stays, and the sentences of all others are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.llm.texts import saved, small_batches, spaced_words, text_bytes
from flatlog.sources.logs import read_table

#: Words from which on a run of sentences counts as a passage.
PASSAGE_WORDS = 30

#: The end of a sentence: its mark with other signs behind it, then white space; or a line break.
_END = re.compile(rb"[.!?][^\w\s\x80-\xff]*\s+|\n\s*")
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

SPANS = "doc_id long, version long, first int, last int, hash long, other int"


def sentence_ends(text: bytes) -> np.ndarray:
    """Offsets at which the sentences of a text end, the white space behind them included."""
    ends = [m.end() for m in _END.finditer(text)]
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return np.array(ends, np.int64)


def passages(text: bytes, least: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From each sentence on and up to each, the shortest run of at least so many words: first and last sentence, and two hashes.

    No run is given twice.  Case and white space do not matter to the hashes.
    """
    ends = sentence_ends(text)
    words = [spaced_words(text[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    upto = np.cumsum([0, *map(len, words)])
    last = np.searchsorted(upto, upto[:-1] + least)
    first = np.flatnonzero(last < len(upto))
    last = last[first]
    # a run that ends where one of these does is one of them, so only the other ends are new
    ends_left = np.setdiff1d(np.arange(1, len(upto)), last)
    begins = np.searchsorted(upto, upto[ends_left] - least, "right") - 1
    first, last = np.append(first, begins[begins >= 0]), np.append(last, ends_left[begins >= 0])
    codes = np.array([xxhash.xxh3_64_intdigest(b" ".join(w)) for w in words], np.uint64)
    hashes = []
    for factor in _FACTORS:
        # a run's hash is a difference of running sums, moved back to the power 0 of the factor
        n, inverse = len(codes), pow(factor, -1, 2**64)
        powers = np.cumprod(np.append(np.uint64(1), np.full(n, factor, np.uint64)))
        back = np.cumprod(np.append(np.uint64(1), np.full(n, inverse, np.uint64)))
        sums = np.append(np.uint64(0), np.cumsum(codes * powers[:-1]))
        hashes.append((sums[last] - sums[first]) * back[first])
    return first, last - 1, hashes[0].view(np.int64), (hashes[1] >> np.uint64(33)).astype(np.int32)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``repeats``: runs of sentences (``first``, ``last``) that occur earlier in the collection.

    Earlier means in a document of a smaller id, or further up in the same one.
    Of texts with one id, or without any, that of the smaller ``version`` (a
    hash of the text) is earlier.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most=2 << 20):
            found = [passages(t or b"") for t in text_bytes(batch["text"])]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(rows), batch["version"].take(rows), *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int32())))],
                                             [x.split()[0] for x in SPANS.split(", ")])

    spans = saved(docs.select("doc_id", "version", "text").mapInArrow(split, SPANS), "spans")
    origin = saved(spans.groupBy("hash", "other").agg(F.min(F.struct("doc_id", "version", "first")).alias("origin"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"), "origins")
    return (spans.join(origin, ["hash", "other"]).filter(~F.struct("doc_id", "version", "first").eqNullSafe(F.col("origin")))
            .groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "last")).alias("repeats")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document row: ``text`` without repeated passages, ``n_sentences``, ``n_removed`` and ``changed``.

    Documents without repeats keep their texts as they are, null ones included.
    Rows equal in id and text count as one document and get the same result; a
    document without an id comes before all others.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, sizes, gone = [], [], []
            for text, repeats in zip(text_bytes(batch["text"]), batch["repeats"].to_pylist()):
                ends = sentence_ends(text or b"")
                keep = np.ones(len(ends), bool)
                for run in repeats or ():
                    keep[run["first"]:run["last"] + 1] = False
                starts = np.append(0, ends[:-1]) if len(ends) else ends
                texts.append(text if keep.all() else b"".join(text[a:b] for a, b in zip(starts[keep], ends[keep])))
                sizes.append(len(ends))
                gone.append(int((~keep).sum()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())],
                                             ["doc_id", "text", "n_sentences", "n_removed"])

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    found = repeated_passages(docs).toDF("id", "hash", "repeats")
    return (docs.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("hash")), "left").select("doc_id", "text", "repeats")
            .mapInArrow(cut, "doc_id long, text string, n_sentences long, n_removed long").withColumn("changed", F.col("n_removed") > 0))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the passages that earlier ones have."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
