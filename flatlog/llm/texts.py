"""Words, hashes and saved tables shared by the training-data operators.

Documents are a DataFrame with an id column (``doc_id``) and a text column
(``text``); further columns are ignored unless an operator says otherwise.
Texts are handled as UTF-8 bytes inside tasks, one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlog.settings import fresh_dir

#: Upper-case A-Z to lower case; every other byte stays.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: The same, with each ASCII byte that is no letter or digit turned into a space.
ALPHANUMERIC = bytes(_LOWER[c] if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: Largest number of cached words or pieces in one Python worker.
CACHE_ENTRIES = 500_000


def saved(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written to the session's shared work folder and read back.

    Cuts the lineage: later steps neither repeat the work nor lose it when an
    executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(ALPHANUMERIC).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of characters other than ASCII white space."""
    return text.translate(_LOWER).split()


class WordHashes(dict):
    """64-bit hash of each word, remembered per worker up to a fixed size."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow column."""
    return column.cast(pa.binary()).to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, start, total = np.cumsum(sizes, dtype=np.int64), 0, 0
        while start < len(sizes):
            stop = max(start + 1, int(np.searchsorted(ends, total + most, "right")))
            yield batch.slice(start, stop - start)
            start, total = stop, int(ends[stop - 1])


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column with one list for each array."""
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts) if parts else [], kind))
