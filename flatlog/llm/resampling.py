"""Drawing the documents that are most like a target text collection.

Every run of one to three words is a feature, hashed into a fixed number of
buckets with CRC-32.  A bucket that is more frequent in the target than in the
documents has a positive gain; a document's weight is the sum of the gains of
its features.  Documents are drawn without replacement in proportion to the
exponential of their weights, by adding Gumbel noise derived from their ids
and taking the highest scores.

CRC-32 is linear: a byte's share of the checksum depends only on its value and
on how many bytes follow it.  Those shares are computed once, so the checksums
of all overlapping features of a text are table look-ups and one
``bitwise_xor.reduceat``.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.llm.texts import ALPHANUMERIC, saved, small_batches, text_bytes
from flatlog.sources.logs import read_table

#: Buckets, the longest feature in words, and the fewest words of a document that can be drawn.
BUCKETS, FEATURE_WORDS, LEAST_WORDS = 10_000, 3, 20
#: Documents drawn, in percent of those that can be.
PERCENT = 5
#: Gains and noise are whole numbers, in units of one divided by this.
UNITS = 1000

#: Bytes that the table of shares reaches from a span's end; longer spans are folded in blocks of this size.
REACH = 64
#: The share of each byte value in the CRC-32 of a span, by the number of bytes after it.
SHARES = np.array([[zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for b in range(256)] for d in range(REACH)], np.uint32)
#: What a span's length alone adds: the CRC-32 of as many zero bytes.
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)

#: Words whose features are hashed at once, so that their bytes stay in the processor's cache.
WORDS_AT_ONCE = 1 << 13


def run_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """CRC-32 of each run of one word, then of two neighbouring words, and so on.

    Words are separated by one byte.  A run has the shares of the run that
    starts with its second word, so only its first word's bytes are looked up.
    """
    shares = np.zeros(len(starts) + 1, np.uint32)
    for words in range(1, min(FEATURE_WORDS, len(starts)) + 1):
        first = starts[:len(starts) - words + 1]
        length = ends[words - 1:] - first
        own = (ends if words == 1 else starts[1:])[:len(first)] - first
        fits = length <= REACH
        if fits.all():
            shares = span_shares(data, first, own, length - own) ^ shares[1:]
            yield shares ^ LENGTHS.take(length)
        else:
            later, shares = shares[1:], np.zeros(len(first), np.uint32)
            shares[fits] = span_shares(data, first[fits], own[fits], (length - own)[fits]) ^ later[fits]
            out = shares ^ LENGTHS.take(length, mode="clip")
            out[~fits] = long_checksums(data, first[~fits], length[~fits])
            yield out


def span_shares(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The XOR of the shares of each span's bytes, with ``after`` further bytes behind the span."""
    if not len(starts):
        return np.empty(0, np.uint32)
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1])
    share = np.repeat(ends + after - 1, sizes)
    share -= place
    share <<= 8
    place += np.repeat(starts - ends + sizes, sizes)
    share |= data.take(place)
    return np.bitwise_xor.reduceat(SHARES.ravel().take(share), ends - sizes)


def long_checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of spans of any length, folded block by block."""
    out, open_ = np.empty(len(starts), np.uint32), np.arange(len(starts))
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)  # the register starts with all bits set
    block = (sizes - 1) % REACH + 1  # the first block takes what is left over, so that all others are full
    state = span_shares(data, starts, block, 0 * block) ^ LENGTHS.take(block) ^ state
    while len(open_):
        starts, sizes = starts + block, sizes - block
        done = sizes == 0
        out[open_[done]] = ~state[done]
        open_, starts, sizes, state = open_[~done], starts[~done], sizes[~done], state[~done]
        # A register moves on like four more bytes at the start of the block.
        moved = np.bitwise_xor.reduce([SHARES[REACH - 1 - k][state >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])
        block = np.full(len(open_), REACH)
        state = moved ^ span_shares(data, starts, block, 0 * block)
    return out


def text_features(texts: list[bytes | None]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text, and the features as arrays of text places and buckets."""
    joined = b" ".join([b"", *(t or b"" for t in texts), b""]).translate(ALPHANUMERIC)
    data = np.frombuffer(joined, np.uint8)
    word = data != 32
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    offsets = np.cumsum([1, *(len(t or b"") + 1 for t in texts)])
    owner = np.searchsorted(offsets, starts, "right") - 1
    # From here on exactly one space stands between two words.
    word[1:] |= word[:-1]
    data = data[word]
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes

    def features() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for k in range(0, len(starts), WORDS_AT_ONCE):
            here = slice(k, k + WORDS_AT_ONCE + FEATURE_WORDS - 1)
            for more, checksums in enumerate(run_checksums(data, starts[here], ends[here])):
                checksums = checksums[:WORDS_AT_ONCE]
                first, last = owner[k:k + len(checksums)], owner[k + more:k + more + len(checksums)]
                inside = first == last
                yield first[inside], checksums[inside] % BUCKETS

    return np.bincount(owner, minlength=len(texts)), features()


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            for _, buckets in text_features(text_bytes(batch["text"]))[1]:
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket from its counts in the documents and in the target."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(UNITS * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())])


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of each document."""
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_words, features = text_features(text_bytes(batch["text"]))
            n, weight = np.zeros((2, len(n_words)), np.int64)
            for owner, buckets in features:
                n += np.bincount(owner, minlength=len(n))
                weight += np.bincount(owner, gains[buckets], len(n)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words), pa.array(n), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(weights, "doc_id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = 42) -> DataFrame:
    """Per document ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank`` from 1.

    ``documents`` needs ``doc_id`` and ``text``, ``target`` needs ``text``;
    other columns are ignored.  A null text has no words, a null id is hashed
    as an empty one and comes first among ties.  Repeated rows are documents of
    their own, with equal scores.  Without any target text the gains only
    reflect how rare a feature is among the documents.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-UNITS * F.log(-F.log((noise + 0.5) / 4294967296)))
    scored = weigh(documents, gains).withColumn("score", F.col("weight") + gumbel).withColumn("enough", F.col("n_words") >= LEAST_WORDS)
    # Sorted over all partitions; the id of a row then holds its partition and its place there.
    order = [F.desc("enough"), F.desc("score"), F.asc("doc_id")]
    placed = saved(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "scored")
    part = F.shiftright("place", 33)
    sizes = placed.filter("enough").groupBy(part.alias("part")).count().orderBy("part").collect()  # one row per partition
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    offsets = placed.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = F.col("enough") & (rank <= before[-1] * percent // 100)
    return (placed.withColumn("part", part).join(F.broadcast(offsets), "part", "left")
            .select("doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` drawn for their likeness to the texts of ``benchmark``."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
