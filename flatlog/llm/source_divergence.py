"""How much the sources of each language differ in their words.

Each language keeps the terms that stand in enough of its documents, and each
source has a smoothed share of every kept term, in parts per billion.  Two
sources differ by the sum of the differences of their shares; a source's
typical terms are those whose share is furthest above the language's.

The comparison of sources is a cube: a task owns one cell of (sources, other
sources, terms), gets the slices of the counts that the cell needs, and adds
up the differences over its terms.  The cells of one pair are then summed along
the axis of terms, so neither many sources nor many terms meet in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlog.llm.texts import ALPHANUMERIC, CACHE_ENTRIES, saved, small_batches, text_bytes
from flatlog.sources.logs import read_table

#: Documents of a language in which a kept term stands, and typical terms listed per source.
LEAST_DOCUMENTS, TYPICAL_TERMS = 30, 50
#: Shares are counted in parts per ``WHOLE``, with ``ADDED`` occurrences more of each term.
WHOLE, ADDED = 1_000_000_000, 5
#: Sources and terms along the edges of a cell.
CELL_SOURCES, CELL_TERMS = 32, 1024

#: A-Z to lower case, every other ASCII byte that is no letter to a space.
_LETTERS = bytes(32 if chr(c).isdigit() and c < 128 else ALPHANUMERIC[c] for c in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` occurrences and ``docs`` with the term.

    Each source has a row with a null term too, so that those without terms are known.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in found.items():
                terms = [None, *n]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                                                  pa.array([0, *n.values()]), pa.array([0, *(docs[t] for t in n)])], names)
            found.clear()

        for batch in small_batches(batches):
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), text_bytes(batch["text"])):
                n, docs = found.get((lang, source)) or found.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(_LETTERS).split()
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in found.values()) > CACHE_ENTRIES:
                yield from rows()
        yield from rows()

    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, exact at any size."""
    return F.lit(1) + F.call_function("div", (n + ADDED).cast("decimal(20,0)") * WHOLE, (total + ADDED * terms).cast("decimal(20,0)"))


def compare_cell(key: tuple, cell: pa.Table) -> pa.Table:
    """Partial differences of the pairs of sources of one cell.

    Rows without a term give a source's ``share`` of every term that it lacks.
    A pair's difference over terms that both lack is the same for each, so the
    first cell along the terms counts it for all ``terms``, and each cell takes
    it off for the terms that it has.
    """
    x, y, z = (k.as_py() for k in key[1:4])
    head = cell.filter(pa.compute.is_null(cell["term"]))
    body = cell.filter(pa.compute.is_valid(cell["term"]))
    names, absent = head["source"].to_pylist(), head["share"].to_numpy()
    code = {name: k for k, name in enumerate(names)}
    terms = body["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    shares[[code[s] for s in body["source"].to_pylist()], terms.indices.to_numpy()] = body["share"].to_numpy()
    more = (head["terms"][0].as_py() if z == 0 else 0) - shares.shape[1]
    block = head["block"].to_numpy()
    out = []
    for k in np.flatnonzero(block == x):
        others = np.flatnonzero(block == y) if x != y else np.arange(k + 1, len(names))
        value = np.abs(shares[others] - shares[k]).sum(axis=1) + more * np.abs(absent[others] - absent[k])
        out += [(names[k], names[o], v) for o, v in zip(others.tolist(), value.tolist())]
    a, b, value = zip(*out) if out else ((), (), ())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(out), pa.string()), "a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()),
                     "value": pa.array(value, pa.int64())})


def source_divergence(documents: DataFrame) -> DataFrame:
    """Per language and source: its difference from each other source (part ``pair``) and its typical terms (``term``).

    ``documents`` needs ``lang``, ``source`` and ``text``, of which nulls are
    read as empty texts; other columns are ignored.  Terms are runs of letters
    and non-ASCII characters, with A-Z in lower case.  Repeated rows count each
    time.  Ranks start at 1 for the highest ``value``, ties in order of ``item``.
    """
    counts = saved(count_terms(documents), "terms")
    same = Window.partitionBy("lang", "term")
    kept = saved(counts.filter("term is not null")
                 .select("lang", "source", "term", "n", F.sum("n").over(same).alias("lang_n"), F.sum("docs").over(same).alias("docs"),
                         (F.min("source").over(same) == F.col("source")).alias("first"))
                 .filter(F.col("docs") >= LEAST_DOCUMENTS), "kept")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    sources = counts.filter("term is null").select("lang", "source")
    sizes = sources.groupBy("lang").agg(F.ceil(F.count("*") / CELL_SOURCES).alias("blocks"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = saved(sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sizes, "lang")
                   .select("lang", "source", "blocks", F.coalesce("total", none).alias("total"), F.coalesce("lang_total", none).alias("lang_total"),
                           F.coalesce("terms", none).alias("terms"), F.pmod(F.xxhash64("source"), "blocks").alias("block"),
                           F.greatest(F.ceil(F.col("terms") / CELL_TERMS), F.lit(1)).alias("slices")), "sources")
    entries = kept.select("lang", "source", "term", "n", "lang_n").join(groups, ["lang", "source"])
    entries = saved(entries.select("lang", "source", "term", "blocks", "block", "terms", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
                                   share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
                                   F.pmod(F.xxhash64("term"), "slices").alias("z")), "shares")

    lacking = F.when(F.col("terms") > 0, share(none, F.col("total"), F.col("terms"))).otherwise(0)
    heads = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), "blocks", "block", "terms", lacking.alias("share"),
                          F.explode(F.sequence(none, F.col("slices") - 1)).alias("z"))
    cube = heads.unionByName(entries.drop("lang_share")).withColumn("other", F.explode(F.sequence(none, F.col("blocks") - 1)))
    pairs = (cube.select("lang", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "z", "block", "source", "term", "terms", "share")
             .groupBy("lang", "x", "y", "z").applyInArrow(compare_cell, "lang string, a string, b string, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    above = (entries.filter(F.col("share") > F.col("lang_share"))
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(above.withColumn("rank", rank).filter(F.col("rank") <= TYPICAL_TERMS))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of ``documents`` within each language."""
    return source_divergence(read_table(spark, folder, "documents"))
