"""Packing of tokenized documents into training sequences of one fixed length.

Documents are cut into pieces of at most one sequence.  How pieces are
combined is a cutting-stock problem on their length histogram: a linear
program over patterns (which lengths share a sequence), whose columns are
generated by a knapsack dynamic program.  The rounded pattern counts are then
handed out to the pieces by their rank within their length class.  Only the
histogram, a few hundred numbers at any corpus size, leaves the cluster.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlog.llm.texts import CACHE_ENTRIES, saved, small_batches
from flatlog.sources.logs import read_table

#: Tokens in a sequence.
SEQUENCE = 2048
#: Lengths are planned in steps of so many tokens, so a piece wastes fewer than that.
STEP = 16
#: Follows every document.
END_ID = 1

PIECES = ("doc_id long, start long, length long, doc_tokens long, ids binary, "
          "part int, size_class int, nth long")


def byte_pair_encoder(folder: str):
    """The 50k byte-level BPE below ``folder``, from its vocabulary in rank order."""
    import base64

    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    split = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("byte_bpe_50k", pat_str=split, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


class TokenIds(dict):
    """Token ids, as little-endian 32-bit numbers, of words that follow a space.

    The encoder never joins text across a single space between two words, so
    the ids of a text are those of its words, and each word is encoded once.
    """

    def __init__(self, folder: str):
        super().__init__()
        self.encoder = byte_pair_encoder(folder)
        self.sizes = np.array([len(self.encoder.decode_single_token_bytes(k)) for k in range(self.encoder.n_vocab)])

    def encode(self, text: str) -> bytes:
        return array("I", self.encoder.encode(text, allowed_special="all")).tobytes()

    def learn(self, words: set[str]) -> None:
        """Encodes the words that are new, all in one text, and takes their ids apart again."""
        if len(self) + len(words) > CACHE_ENTRIES:
            self.clear()
        new = words - self.keys()
        for word in [w for w in new if not w or "<|" in w or w[0].isspace() or w[-1].isspace()]:
            self[word] = self.encode(" " + word)
            new.discard(word)
        if new:
            new = list(new)
            ids = np.array(self.encoder.encode_ordinary(" " + " ".join(new)), "<u4")
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) + 1 for w in new])) + 1
            packed, start = ids.tobytes(), 0
            for word, end in zip(new, ends.tolist()):
                self[word] = packed[4 * start:4 * end]
                start = end

    def of(self, texts: list[str]) -> list[bytes]:
        split = [None if "  " in t or t[-1:].isspace() else t.split(" ") for t in texts]
        self.learn(set(chain.from_iterable(words[1:] for words in split if words)))
        return [self.encode(text) if words is None else self.encode(words[0]) + b"".join(map(self.__getitem__, words[1:]))
                for text, words in zip(texts, split)]


def cut_into_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of each document and its end mark, in pieces of at most a sequence.

    ``size_class`` is a piece's length in steps, and ``nth`` its place among
    those of the same class in the same partition.  A null text is empty, and
    leaves the end mark alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = TokenIds(tokenizer_dir or os.environ["TOKENIZER_DIR"]), TaskContext.get().partitionId()
        seen, end = [0] * (SEQUENCE // STEP + 1), array("I", [END_ID]).tobytes()
        for batch in small_batches(batches, most=2 << 20):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tokens.of([t or "" for t in batch["text"].to_pylist()])):
                ids += end
                for start in range(0, len(ids) // 4, SEQUENCE):
                    piece = ids[4 * start:4 * (start + SEQUENCE)]
                    size = -(-len(piece) // 4 // STEP)
                    rows.append((doc_id, start, len(piece) // 4, len(ids) // 4, piece, part, size, seen[size]))
                    seen[size] += 1
            names = [x.split()[0] for x in PIECES.split(", ")]
            types = [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_pattern(values: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of sizes (1, 2, ...) that fits ``capacity``: how many of each."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        n = min(room, len(values))
        total = values[:n] + best[room - 1::-1][:n]
        choice[room] = np.argmax(total) + 1
        best[room] = total[choice[room] - 1]
    pattern = np.zeros(len(values), int)
    room = int(capacity)
    while room > 0 and best[room] > 0:
        pattern[choice[room] - 1] += 1
        room -= choice[room]
    return np.where(values > 0, pattern, 0)


def plan_patterns(counts: np.ndarray, capacity: int, gap: float = 5e-4, most: int = 3_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often each is used, so that ``counts`` pieces of sizes 1, 2, ... are all placed.

    Column generation ends when the linear program is within ``gap`` of its
    lower bound, or after ``most`` columns.  Rounding down leaves a few pieces, which are placed largest first.
    """
    left = np.array(counts, int)
    sizes = np.flatnonzero(left)
    if not len(sizes):
        return []
    basis = np.diag(capacity // (sizes + 1.0))
    demand = left[sizes].astype(float)
    inverse = np.diag(1 / np.diag(basis))
    for step in range(most):
        if step % 50 == 49:  # a Newton step takes back rounding errors
            inverse = 2 * inverse - np.einsum("ij,jk->ik", inverse, np.einsum("ij,jk->ik", basis, inverse))
        prices = inverse.sum(axis=0)
        values = np.zeros(len(left))
        values[sizes] = np.maximum(prices, 0)
        column = best_pattern(values, capacity)[sizes].astype(float)
        if prices @ column <= 1 + gap:
            break
        change, amounts = inverse @ column, np.maximum(inverse @ demand, 0)
        usable = change > 1e-9
        ratios = np.where(usable, amounts / np.where(usable, change, 1), np.inf)
        out = int(np.argmin(ratios))
        basis[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    plan = []
    for column, amount in zip(basis.T, inverse @ demand):
        pattern = np.zeros(len(left), int)
        pattern[sizes] = np.round(column).astype(int)
        used = min([max(0, int(amount + 1e-6)), *(left[pattern > 0] // pattern[pattern > 0])])
        if used:
            plan.append((pattern, used))
            left -= pattern * used
    while left.any():
        pattern, room = np.zeros(len(left), int), capacity
        for size in np.flatnonzero(left)[::-1] + 1:
            pattern[size - 1] = min(left[size - 1], room // size)
            room -= size * pattern[size - 1]
        used = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, used))
        left -= pattern * used
    return plan


def sequence_of(plan: list[tuple[np.ndarray, int]]):
    """A column function: the sequence of the piece of a size class and rank, by the plan."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    ranks, first = {}, 0
    for pattern, used in plan:
        for size in np.flatnonzero(pattern) + 1:
            each = int(pattern[size - 1])
            slots.setdefault(int(size), []).append((ranks.get(size, 0), first, each))
            ranks[size] = ranks.get(size, 0) + each * used
        first += used
    tables = {size: np.array(rows, np.int64).T for size, rows in slots.items()}

    @F.pandas_udf("long")
    def place(size_class: pd.Series, rank: pd.Series) -> pd.Series:
        sizes, ranks_, out = size_class.to_numpy(), rank.to_numpy(), np.zeros(len(rank), np.int64)
        for size in np.unique(sizes):
            starts, firsts, each = tables[int(size)]
            here = sizes == size
            at = np.searchsorted(starts, ranks_[here], "right") - 1
            out[here] = firsts[at] + (ranks_[here] - starts[at]) // each[at]
        return pd.Series(out)

    return place


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` (saved, with any further columns) with ``sequence_id`` and ``offset``, their place in it."""
    per_part = pieces.groupBy("part", "size_class").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    per_part = saved(per_part.select("part", "size_class", "n", F.coalesce(before, F.lit(0)).alias("before")), "lengths")
    counts = np.zeros(SEQUENCE // STEP, int)
    for r in per_part.groupBy("size_class").agg(F.sum("n").alias("n")).collect():
        counts[r.size_class - 1] = r.n
    place = sequence_of(plan_patterns(counts, SEQUENCE // STEP))
    placed = (pieces.join(per_part.drop("n"), ["part", "size_class"])
              .withColumn("sequence_id", place("size_class", F.col("before") + F.col("nth"))))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
            .drop("part", "size_class", "nth", "before"))


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None, pad_id: int = 0) -> DataFrame:
    """One row per sequence: its ``ids`` (little-endian 32-bit), padded, and its ``documents`` in order.

    Each of ``documents`` is a piece: ``offset`` in the sequence, ``doc_id``,
    ``start`` in the document's ids, ``length``, and the document's ``doc_tokens``.
    """
    packed = pack(saved(cut_into_pieces(docs, tokenizer_dir), "pieces"))
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "doc_tokens", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    padding = F.lit(array("I", [pad_id]).tobytes())
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.rpad(joined, 4 * SEQUENCE, padding).alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("documents"))


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """The pieces of documents in training sequences, with their token ids read from there and a checksum of them."""
    pieces = sequences.select("sequence_id", F.col("ids").alias("all"), F.explode("documents").alias("p"))
    ids = F.substring("all", 4 * F.col("p.offset").cast("int") + 1, 4 * F.col("p.length").cast("int"))
    return pieces.select("p.doc_id", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset", ids.alias("ids"))


def packed_digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document went, with a checksum of its token ids in the sequence."""
    return sequence_pieces(training_sequences(docs, tokenizer_dir)).drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences."""
    return packed_digest(read_table(spark, folder, "documents"))
