"""Which values a JSON text holds, and where.

Bodies are walked in Arrow batches: a parsed VARIANT no longer tells ``5.0``
from ``5``, and its levels could only be exploded one at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TYPE_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
#: Texts walked before their places are handed on.
TEXTS_AT_ONCE = 1000
#: Places counted in a task before their counts are handed on.
PLACES_AT_ONCE = 100_000


def _unique(pairs: list[tuple]) -> dict:
    fields = dict(pairs)
    if len(fields) < len(pairs):
        raise ValueError("repeated key")
    return fields


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def places(text: str | None) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON object; none for any other text or one that repeats a key.

    ``$`` is the root, ``[*]`` stands for every element of an array.
    """
    try:
        document = json.loads(text or "", object_pairs_hook=_unique, parse_int=lambda digits: 0, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    found, todo = set(), [("$", document)] if isinstance(document, dict) else []
    while todo:
        path, value = todo.pop()
        found.add((path, TYPE_NAMES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[*]", inner) for inner in value]
    return found


def value_places(rows: DataFrame, text: str) -> DataFrame:
    """The other columns of ``rows`` with ``path`` and ``value_type``, once for each place and type in the row's ``text``."""
    kept = [c for c in rows.columns if c != text]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = [(row, path.encode(errors="replace"), kind) for row, value in enumerate(part[text].to_pylist()) for path, kind in places(value)]
                row, path, kind = zip(*found) if found else ((), (), ())
                own = part.select(kept).take(pa.array(row, pa.int32()))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(path, pa.binary()).cast(pa.string()), pa.array(kind, pa.string())],
                                                 [*kept, "path", "value_type"])

    schema = T.StructType([rows.schema[c] for c in kept]).add("path", "string").add("value_type", "string")
    return rows.mapInArrow(walk, schema)


def place_counts(rows: DataFrame, text: str, group: str, day: str, record: str) -> DataFrame:
    """Per value of ``group``, path and type: rows that have such a value and a ``record``, and their first and last ``day``.

    Counts are partial: one row for each task, or more where a task meets very many places.
    """
    kinds = T.StructType([rows.schema[group]]).add("path", "string").add("value_type", "string").add("n", "long").add("first", rows.schema[day].dataType).add(
        "last", rows.schema[day].dataType)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, list] = {}
        types: list[pa.DataType] = []

        def handed_on() -> pa.RecordBatch:
            keys, values = zip(*counts.items())
            own, path, kind = zip(*keys)
            n, first, last = zip(*values)
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([list(x) for x in own], types[0]), pa.array([p.encode(errors="replace") for p in path], pa.binary()).cast(pa.string()),
                 pa.array(kind, pa.string()), pa.array(n, pa.int64()), pa.array(first, types[1]), pa.array(last, types[1])], kinds.names)

        for batch in batches:
            types = [batch.schema.field(group).type, batch.schema.field(day).type]
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                for value, own, at, known in zip(*[part[c].to_pylist() for c in (text, group, day)], part[record].is_valid().to_pylist()):
                    own = tuple(own)
                    for path, kind in places(value):
                        entry = counts.get((own, path, kind))
                        if entry is None:
                            counts[own, path, kind] = [int(known), at, at]
                            continue
                        entry[0] += known
                        if at < entry[1]:
                            entry[1] = at
                        elif at > entry[2]:
                            entry[2] = at
                    if len(counts) >= PLACES_AT_ONCE:
                        yield handed_on()
        if counts:
            yield handed_on()

    return rows.select(text, group, day, record).mapInArrow(walk, kinds)
