"""Personal data in texts: fixed formats, and spans that a learned classifier adds.

Four formats (e-mail and IP addresses, card and phone numbers) are always
reported.  Other number-like and key-like strings are candidates: simple
labelers vote on each, by its shape, by field names near it, and by what
surrounds it.  Expectation-maximisation over all votes of the corpus estimates
how reliable each labeler is, and with that how likely each candidate is
personal; a logistic classifier trained on these likelihoods decides.  Both
work on counts of equal candidates, a table whose size the corpus does not change.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.llm.texts import small_batches
from flatlog.sources.logs import read_table

#: Kinds with a fixed format, in the order in which they are reported.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that the classifier may add.
ADDED_KINDS = ("number", "secret")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DIGIT = re.compile("[0-9]")

#: Number-like strings of 7 digits or more, and key-like ones of 20 characters or more.
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_SECRET = re.compile(r"[0-9A-Za-z_]{20,}")

#: Field names that announce personal data or secrets, and some that announce other numbers.
PERSONAL_NAMES = ("account", "acct", "api_key", "birth", "card", "fax", "iban", "id", "key", "mobile", "passport", "password",
                  "phone", "secret", "ssn", "tax", "tel", "token")
OTHER_NAMES = ("amount", "chapter", "isbn", "issn", "line", "order", "page", "population", "price", "total", "version", "year")
_PERSONAL = re.compile(rf"(?i)\b(?:{'|'.join(PERSONAL_NAMES)})\b")
_OTHER = re.compile(rf"(?i)\b(?:{'|'.join(OTHER_NAMES)})\b")
_GROUPED = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}")
_HEX = re.compile(r"(?:[0-9a-f]{32,}|[0-9A-F]{32,})")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    odd = digits[-1::-2]
    even = digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    low, at = 0, text.find("@")
    while at >= 0:
        before = text[low:at]
        start = low + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        low = domain.end() if domain else at + 1
        if domain:
            yield "email", start, low
        at = text.find("@", low)


def base_spans(text: str) -> list[Span]:
    """The spans of fixed formats by kind, then start; offsets in characters."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, int]]:
    """Further spans that may be personal, with the labelers' votes packed into a number.

    Each labeler votes 0 (no opinion), 1 (not personal) or 2 (personal).
    """
    if not _DIGIT.search(text):
        return
    spans = [("secret", m.start(), m.end()) for m in _SECRET.finditer(text) if _DIGIT.search(m[0])]
    busy = sorted({(start, end) for _, start, end in taken + spans})
    starts, reach = [start for start, _ in busy], list(accumulate((end for _, end in busy), max))
    spans += [("number", m.start(), m.end()) for m in _NUMBER.finditer(text)]
    for kind, start, end in spans:
        at = bisect_left(busy, (start, end))
        itself = busy[at:at + 1] == [(start, end)]
        if at and reach[at - 1] > start or bisect_left(starts, end) > at + itself:
            continue  # it overlaps another one
        value, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 2]
        shape = 2 if _GROUPED.fullmatch(value) or _HEX.fullmatch(value) else 1 if kind == "secret" and not re.search("[0-9].*[A-Za-z].*[0-9]", value) else 0
        named = 2 if _PERSONAL.search(before) else 1 if _OTHER.search(before) else 0
        given = 2 if re.search(r"[=:]\s*[\"']?$", before) else 1 if re.search(r"[$€£]\s?$|[.,][0-9]*$", before) or after[:1] == "%" else 0
        mixed = 2 if len(set(value)) >= 8 else 1 if len(set(value) - set(" ().-")) <= 3 else 0
        yield (kind, start, end), ADDED_KINDS.index(kind) + 2 * (shape + 3 * (named + 3 * (given + 3 * mixed)))


def _votes(patterns: np.ndarray) -> np.ndarray:
    rest = patterns // 2
    return np.stack([rest // 3**k % 3 for k in range(4)], axis=1)


def reliable_labels(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """How likely each vote pattern is personal: expectation-maximisation over the labelers' reliabilities."""
    personal = np.clip(0.5 + 0.2 * ((votes == 2).sum(axis=1) - (votes == 1).sum(axis=1) - 0.5), 0.05, 0.95)
    for _ in range(steps):
        weights = np.stack([counts * (1 - personal), counts * personal])
        log = np.log(weights.sum(axis=1) + 1)[:, None]
        for k in range(votes.shape[1]):
            chance = np.stack([weights[:, votes[:, k] == v].sum(axis=1) for v in range(3)], axis=1) + 1
            # opinions count, silence does not
            log = log + np.where(votes[:, k] > 0, np.log(chance / chance.sum(axis=1, keepdims=True))[:, votes[:, k]], 0)
        personal = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
    return personal


def train_span_classifier(patterns: dict[int, int], steps: int = 500) -> frozenset[int]:
    """The patterns of candidates that a logistic classifier takes for personal.

    ``patterns`` has the number of candidates of each pattern; there are at most 162.
    """
    if not patterns:
        return frozenset()
    keys, counts = np.array(list(patterns)), np.array(list(patterns.values()), float)
    votes = _votes(keys)
    target = reliable_labels(votes, counts)
    inputs = np.column_stack([np.ones(len(keys)), keys % 2, *(votes == 1).T, *(votes == 2).T]).astype(float)
    weights, share = np.zeros(inputs.shape[1]), np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        weights += 4 * (inputs.T @ (share * (target - chance)) - 1e-4 * weights)
    return frozenset(keys[inputs @ weights > 0].tolist())


def learn_spans(docs: DataFrame) -> frozenset[int]:
    """Votes on the candidates of all ``docs``, and what the classifier makes of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in small_batches(batches):
            for text in batch["text"].to_pylist():
                if text and _DIGIT.search(text):
                    found.update(pattern for _, pattern in candidates(text, base_spans(text)))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], ["pattern", "n"])

    rows = docs.select("text").mapInArrow(count, "pattern int, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    return train_span_classifier({r.pattern: r.n for r in sorted(rows)})


def all_spans(text: str, personal: frozenset[int]) -> tuple[list[Span], list[Span]]:
    """Spans of fixed formats, and those that the classifier adds."""
    base = base_spans(text)
    added = [span for span, pattern in candidates(text, base) if pattern in personal]
    return base, sorted(added, key=lambda s: (ADDED_KINDS.index(s[0]), s[1]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document row: spans of each fixed format counted, their digest, and all ``spans``.

    Spans are ``kind:start:end`` in characters, end exclusive.  A null text is empty.
    """
    personal = learn_spans(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, digests, listed = [], [], []
            for text in batch["text"].to_pylist():
                base, added = all_spans(text or "", personal)
                counts.append([sum(s[0] == kind for s in base) for kind in BASE_KINDS])
                digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                listed.append(_listed(base + added))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(digests), pa.array(listed)],
                ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])

    schema = f"doc_id long, {', '.join(f'n_{k} long' for k in BASE_KINDS)}, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def mask_text(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans by the first one's."""
    parts, end = [], 0
    for start, stop, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null texts stay null, other columns unchanged."""
    personal = learn_spans(docs)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            masked = [t and mask_text(t, sum(all_spans(t, personal), [])) for t in batch["text"].to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(masked, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each of ``documents``."""
    return find_personal_data(read_table(spark, folder, "documents"))
