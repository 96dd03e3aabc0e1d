"""Language of each document, told in two steps.

First the family of the language is predicted, then linear support vector
machines, one for each pair of languages of that family, vote for the
language.  Texts are described by the shares of their letter sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from flatlog.llm.texts import held_out, list_array, saved, small_batches, text_bytes
from flatlog.sources.logs import read_table

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "uralic": ("fi", "et", "hu"),
}
#: Labelled documents to learn from, at most about this many per language.
SAMPLE_PER_LANGUAGE = 1_500
#: Counters that the hashed letter sequences share.
BUCKETS = 4096
#: Language of texts without a letter.
UNKNOWN = "und"

#: A-Z in lower case, other ASCII characters as spaces, bytes of other letters kept.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def profiles(texts: list[bytes | None]) -> np.ndarray:
    """A row per text: square roots of the shares of its sequences of two and three letters."""
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for k, text in enumerate(texts):
        codes = np.frombuffer(b"  " + (text or b"").translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
        pairs = codes[1:] * np.uint32(257) + codes[:-1]
        triples = pairs[1:] * np.uint32(2654435761) + codes[:-2] * np.uint32(40503)
        used = (codes[1:-1] != 32) | (codes[2:] != 32)
        found = np.concatenate([(pairs[1:] * np.uint32(2246822519))[used] >> 20, (triples ^ (triples >> 15))[used] * np.uint32(2246822519) >> 20])
        if len(found):
            rows[k] = np.sqrt(np.bincount(found, minlength=BUCKETS) / len(found))
    return rows


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


class LanguageModel:
    """Weights of the machines that tell families and languages apart.

    Each machine is (first, second, weights, offset); a positive margin speaks
    for ``second``.  ``members`` lists the learned languages of each family.
    """

    def __init__(self, members: dict[str, list[str]], families: list[tuple], languages: dict[str, list[tuple]]):
        self.members, self.families, self.languages = members, families, languages

    @staticmethod
    def _votes(rows: np.ndarray, names: list[str], machines: list[tuple]) -> np.ndarray:
        """For each row, how strongly each name is preferred; rows of the result add up to 1."""
        votes = np.zeros((len(rows), len(names)))
        for first, second, weights, offset in machines:
            chance = 1 / (1 + np.exp(-np.clip(4 * (rows @ weights + offset), -30, 30)))
            votes[:, names.index(first)] += 1 - chance
            votes[:, names.index(second)] += chance
        return votes / max(1, len(machines)) if machines else np.ones((len(rows), len(names)))

    def predict(self, texts: list[str | None], data: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each text; no language (``None``) for readable texts if none was learned."""
        names = sorted(self.members)
        languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        readable = np.flatnonzero([_has_letter(t) for t in texts])
        if not names:
            languages[readable] = None
        elif len(readable):
            rows = profiles([data[k] for k in readable])
            votes = self._votes(rows, names, self.families)
            chosen = votes.argmax(axis=1)
            for k, name in enumerate(names):
                here = np.flatnonzero(chosen == k)
                within = self._votes(rows[here], self.members[name], self.languages[name])
                languages[readable[here]] = np.array(self.members[name], object)[within.argmax(axis=1)]
                top = votes[here, k] * len(self.families) / max(1, len(names) - 1)
                scores[readable[here]] = top if not self.languages[name] else top * within.max(axis=1) * len(self.languages[name]) / (len(self.members[name]) - 1)
        return languages, np.clip(scores, 0, 1)


def fit_machine(rows: np.ndarray, signs: np.ndarray, ridge: float = 1e-4, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss, by accelerated gradients."""
    inputs = np.column_stack([rows, np.ones(len(rows), np.float32)])
    weights = ahead = np.zeros(inputs.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - signs * (inputs @ ahead))
        slope = -2 / len(rows) * ((signs * short) @ inputs)
        slope[:-1] += ridge * ahead[:-1]
        last, weights = weights, ahead - slope / 4
        ahead = weights + step / (step + 3) * (weights - last)
    return weights[:-1], float(weights[-1])


def _machines(rows: DataFrame, pairs: list[tuple[str, str, str]]) -> dict[str, list[tuple]]:
    """Fits one machine per pair (``family`` or ``lang``, first, second), each in a task of its own.

    The sample bounds the rows of a pair; a family's languages share its part.
    """
    if not pairs:
        return {}
    parts = [rows.filter(F.col(kind).isin(first, second) & ((F.lit(kind) == "lang") | (F.col("turn") == 0)))
             .select(F.lit(k).alias("pair"), F.when(F.col(kind) == second, 1.0).otherwise(-1.0).alias("sign"), "profile")
             for k, (kind, first, second) in enumerate(pairs)]

    def fit(key: tuple, group: pa.Table) -> pa.Table:
        profile = group["profile"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)
        weights, offset = fit_machine(profile, group["sign"].to_numpy().astype(np.float32))
        return pa.table({"pair": pa.array([key[0].as_py()], pa.int32()), "weights": pa.array([weights], pa.list_(pa.float32())), "offset": [offset]})

    fitted = reduce(DataFrame.unionAll, parts).groupBy("pair").applyInArrow(fit, "pair int, weights array<float>, offset double").collect()
    out: dict[str, list[tuple]] = {}
    for r in fitted:
        kind, first, second = pairs[r.pair]
        out.setdefault("" if kind == "family" else family(first), []).append((first, second, np.array(r.weights, np.float32), r.offset))
    return out


def learn_languages(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of the ``usable`` rows that have both.

    About ``per_language`` rows of each language are taken, by a hash of their text.
    """
    labelled = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({}, [], {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most=4 << 20):
            yield pa.RecordBatch.from_arrays([batch["lang"], list_array(list(profiles(text_bytes(batch["text"]))), pa.float32())], ["lang", "profile"])

    names = F.create_map(*[F.lit(x) for lang in sizes for x in (lang, family(lang))])
    sharing = Counter(map(family, sizes))
    shares = F.create_map(*[F.lit(x) for lang in sizes for x in (lang, sharing[family(lang)])])
    rows = saved(sample.mapInArrow(describe, "lang string, profile array<float>").select(
        "lang", names[F.col("lang")].alias("family"), F.pmod(F.xxhash64("profile"), shares[F.col("lang")]).alias("turn"), "profile"), "profiles")
    learned = sorted(r.lang for r in rows.select("lang").distinct().collect())
    members: dict[str, list[str]] = {}
    for lang in learned:
        members.setdefault(family(lang), []).append(lang)
    pairs = [("family", a, b) for a, b in combinations(sorted(members), 2)]
    machines = _machines(rows, pairs + [("lang", a, b) for langs in members.values() for a, b in combinations(langs, 2)])
    return LanguageModel(members, machines.get("", []), {name: machines.get(name, []) for name in members})


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; ``und`` and 0 where a text is null or has no letter.

    If the model has learned no language, that of readable texts is null.
    Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few kilobytes for each pair of languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most=4 << 20):
            languages, scores = shared.value.predict(batch["text"].to_pylist(), text_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of ``documents``, learned from four in five of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.select("text", "lang", "doc_id"), ~held_out())
    return predict_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
