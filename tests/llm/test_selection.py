"""Resampling towards a target, differences between sources and exact vector search, against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from flatlog.llm import resampling, source_divergence, vector_search

DOCS = "doc_id long, text string, lang string, source string, score string, rank string, term string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_documents() -> list[tuple]:
    """Made-up texts of two languages with a hot source, and odd rows: nulls, repeats, no words, a very long word."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeABßé7", k=rng.randint(1, 9))) for _ in range(60)]
    rows = [(k, " ".join(rng.choices(words[k % 3 * 10:], k=rng.randint(5, 60))), "en" if k % 4 else "de", f"s{k % 7 if k % 3 else 0}") for k in range(200)]
    rows += [(300, None, "en", "s0"), (301, "", None, None), (302, " !!! 12", "fr", "only"), (303, "Word " * 40, None, "s1"), (304, "x" * 70_000 + " y" * 30, "en", "s9"),
             (305, words[3] * 40 + " é", "en", "s2"), (None, "no id " * 20, "en", "s0"), (7, *rows[7][1:]), (7, *rows[7][1:])]
    return [(*r, "x", "y", "z") for r in rows]


def features(text: str | None) -> tuple[int, list[int]]:
    found = WORDS.findall(lower(text))
    return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def drawn(rows: list[tuple], target: list[str | None], percent: int) -> Counter:
    every = [(r[0], *features(r[1])) for r in rows]
    here, there = Counter(b for _, _, f in every for b in f), Counter(b for t in target for b in features(t)[1])
    n, m = here.total() + 10_000, there.total() + 10_000
    gain = {b: math.floor(1000 * math.log((there[b] + 1) * n / ((here[b] + 1) * m))) for b in here}
    scored = []
    for doc_id, words, found in every:
        noise = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scored.append((doc_id, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32)))))
    order = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    ranks = {k: n + 1 for n, k in enumerate(map(id, order[:len(order) * percent // 100]))}
    return Counter((r[0], r[2], r[3], r[4], ranks.get(id(r))) for r in scored)


@pytest.mark.parametrize("percent", [5, 100])
def test_draw_equals_plain_version(spark, percent):
    rows, target = made_up_documents(), [made_up_documents()[5][1], None, "", "word word"]
    found = resampling.resample(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == drawn(rows, target, percent)


def test_draw_from_nothing(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert resampling.resample(nothing, nothing).count() == 0
    assert resampling.resample(spark.createDataFrame(made_up_documents(), DOCS), nothing).filter("rank = 1").count() == 1


def test_checksums_of_spans_of_any_length():
    rng = random.Random(2)
    data = rng.randbytes(4000)
    starts, sizes = np.array([rng.randrange(2000) for _ in range(500)]), np.array([rng.choice([1, 3, 63, 64, 65, 128, 129, rng.randrange(1, 2000)]) for _ in range(500)])
    assert resampling.long_checksums(np.frombuffer(data, np.uint8), starts, sizes).tolist() == [zlib.crc32(data[a:a + n]) for a, n in zip(starts, sizes)]


def differences(rows: list[tuple], least: int) -> set[tuple]:
    counts: dict[tuple, Counter] = {}
    standing: dict[str, Counter] = {}
    for _, text, lang, source, *_ in rows:
        found = LETTERS.findall(lower(text))
        counts.setdefault((lang or "", source or ""), Counter()).update(found)
        standing.setdefault(lang or "", Counter()).update(set(found))
    out = set()
    for lang, documents in standing.items():
        kept = [t for t, n in documents.items() if n >= least]
        own = {s: c for (name, s), c in counts.items() if name == lang}

        def shares(c: Counter) -> dict:
            return {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}

        whole, each = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for a in own:
            pairs = sorted((-sum(abs(each[a][t] - each[b][t]) for t in kept), b) for b in own if b != a)
            terms = sorted((whole[t] - each[a][t], t.encode(), t) for t in kept if own[a][t] and each[a][t] > whole[t])[:50]
            out |= {(lang, a, "pair", b, -v, k + 1) for k, (v, b) in enumerate(pairs)} | {(lang, a, "term", t, -v, k + 1) for k, (v, _, t) in enumerate(terms)}
    return out


@pytest.mark.parametrize("cell", [(32, 1024), (2, 5)])
def test_differences_equal_plain_version_in_cells_of_any_size(spark, monkeypatch, cell):
    monkeypatch.setattr(source_divergence, "CELL_SOURCES", cell[0])
    monkeypatch.setattr(source_divergence, "CELL_TERMS", cell[1])
    rows = made_up_documents()
    found = source_divergence.source_divergence(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == differences(rows, 30)
    assert {r.part for r in found} == {"pair", "term"}


def test_differences_of_nothing(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


VECTORS = "vec_id long, embedding array<double>, score string, region string"


def test_search_equals_full_comparison(spark, monkeypatch):
    """Made-up vectors in clusters of different lengths, a very common one, ties, and rows that take no part."""
    for name, value in {"REGION": 60, "TREE": 150, "PAGE": 16, "QUERIES": 3, "EVERY": 20}.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8)) * [[1], [1], [1], [3], [3], [9]]
    rows = {k: (centres[k % 6] + rng.normal(size=8) * 0.2).tolist() for k in range(500)}
    rows |= {k: rows[0] for k in range(500, 900)} | {900: [0.0] * 8, 901: [1.5, 2.5], -20: rows[3]}
    odd = [(1000, None, "", ""), (1020, [], "", ""), (1040, [1.0, None], "", ""), (1060, [float("nan")] * 8, "", ""), (1080, [float("inf")] * 8, "", ""), (None, rows[1], "", "")]
    table = spark.createDataFrame([(k, v, "", "") for k, v in rows.items()] + odd + [(40, rows[40], "", "")], VECTORS)
    ids = np.array(list(rows))
    whole = np.array([[math.floor(1024 * x) for x in v] + [0] * (8 - len(v)) for v in rows.values()])
    want = set()
    for k in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[k]
        best = [j for j in np.lexsort((ids, -scores)) if j != k][:10]
        want |= {(int(ids[k]), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)}
    found = vector_search.top_vectors(table).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_search_with_few_vectors(spark):
    assert vector_search.top_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    assert vector_search.top_vectors(spark.createDataFrame([(0, [1.0], "", "")], VECTORS)).count() == 0
    two = vector_search.top_vectors(spark.createDataFrame([(0, [1.0], "", ""), (5, [2.0], "", "")], VECTORS)).collect()
    assert [tuple(r) for r in two] == [(0, 1, 5, 2 * 1024 ** 2)]


def test_search_reads_few_pages_of_distant_clusters():
    """Stored distances rule pages out: a query near one cluster reads no page of the others."""
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(size=(300, 4)) * 5 + centre for centre in ([5000, 0, 0, 0], [0, 5000, 0, 0], [0, 0, 5000, 0])]).astype(np.int64)
    longest = float((vectors ** 2).sum(axis=1).max())
    lifted = vector_search._lifted(vectors, longest)
    order = rng.permutation(len(vectors))
    pages = list(vector_search.build_pages(lifted[0], np.arange(len(vectors))[order], vectors[order], longest))
    tree = {name: [p[name] for p in pages] for name in ("near", "radius", "centre", "ids", "distances")}
    read = []

    class Counting(list):
        def __getitem__(self, k):
            read.append(k)
            return super().__getitem__(k)

    tree["vectors"] = Counting(p["vectors"].reshape(len(p["ids"]), -1) for p in pages)
    place, ids, scores = vector_search.search_tree(lifted[0], tree, vectors[:1], np.array([0]), np.array([-2 ** 63]), longest)
    best = [j for j in np.lexsort((np.arange(len(vectors)), -(vectors @ vectors[0]))) if j != 0][:10]
    assert ids.tolist() == best and scores.tolist() == (vectors[best] @ vectors[0]).tolist()
    assert 0 < len(read) < len(pages)
