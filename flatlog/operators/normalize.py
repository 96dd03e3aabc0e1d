"""Declarative flat tables over nested message bodies.

A table is declared by the array levels that set its grain, the output
columns (name -> path), the gate that keeps a row, and optional identity
and element-key rules.  Every table is derived on its own from the body
root along its path: one outer generator per array level, every level kept
in its own struct column so that equal field names at two levels never
clash.  Because every explode is outer and every output is de-duplicated,
this gives the same rows as exploding a chain of de-duplicated parents, and
sibling arrays never multiply each other.

All work is built-in Catalyst expressions (generators, struct access, the
variant cast), so each table plans as scan -> filter -> project -> generate
-> partial aggregate -> exchange -> final aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.functions.json import finish, parse_json, prune_schema, read_typed
from flatlog.functions.scalars import date_from_parts, element_key, unix_millis

ROOT = "root"
ANY = "*any*"

#: Envelope columns every entity table starts with, in output order.
ENVELOPE = ("consumer", "dt", "profileId", "correlationId", "sessionId", "consumerId", "req_resp_ts")


@dataclass(frozen=True)
class Level:
    """One array level: its elements are kept as struct column ``alias``.

    With ``merge`` (array name to its fields), ``path`` is a struct whose named
    arrays form one level: an element's field ``item`` names its array, fields
    that its array lacks are null, and elements without any value are left out.
    """

    alias: str
    path: str
    position: bool = False
    merge: tuple[tuple[str, tuple[str, ...]], ...] = ()


@dataclass(frozen=True)
class Out:
    """An output column taken from ``path`` (first part: ``root`` or a level alias).

    ``kind`` is ``value`` (typed leaf or struct), ``json`` (compact JSON
    text), ``date_parts`` (a ``{year, month, day}`` struct to a date) or
    ``key`` (places the table's element key; ``path`` is unused).
    """

    name: str
    path: str
    kind: str = "value"


@dataclass(frozen=True)
class Key:
    """Deterministic key ``name`` of the element at ``level`` in its message.

    ``message`` names the envelope columns that identify the message, by default
    its correlation id and time.
    """

    name: str
    level: str
    message: tuple[str, ...] = ("correlationId", "req_resp_ts")


@dataclass(frozen=True)
class TableSpec:
    """A flat table derived from one endpoint's messages.

    ``gate`` is an output column that must be non-null, ``ANY`` (some own
    payload column is non-null; false, 0 and "" count) or None.  Columns in
    ``inherited`` (parent ids, element keys) do not count for ``ANY``.
    ``identity`` is a body path whose non-null value replaces the envelope
    ``profileId``.
    """

    name: str
    columns: tuple[Out, ...]
    levels: tuple[Level, ...] = ()
    gate: str | None = ANY
    identity: str | None = None
    key: Key | None = None
    inherited: tuple[str, ...] = ()
    envelope: tuple[str, ...] = field(default=ENVELOPE)

    def output_names(self) -> list[str]:
        own = [c.name for c in self.columns]
        if self.key is not None and self.key.name not in own:
            own.append(self.key.name)
        return list(self.envelope) + own

    def body_paths(self) -> list[tuple[str, ...]]:
        """Paths into the body (from its root) that this table reads."""
        resolved: dict[str, tuple[str, ...]] = {ROOT: ()}
        paths = []
        for lvl in self.levels:
            head, *rest = lvl.path.split(".")
            resolved[lvl.alias] = resolved[head] + tuple(rest)
            if lvl.merge:
                paths += [(*resolved[lvl.alias], name, f) for name, fields in lvl.merge for f in fields]
            else:
                paths.append(resolved[lvl.alias])
        merged = {lvl.alias for lvl in self.levels if lvl.merge}
        for c in self.columns:
            if c.kind == "key" or c.path.split(".")[0] in merged:
                continue
            head, *rest = c.path.split(".")
            paths.append(resolved[head] + tuple(rest))
        if self.identity:
            head, *rest = self.identity.split(".")
            paths.append(resolved[head] + tuple(rest))
        return [p for p in paths if p]


def needed_schema(schema: T.StructType, tables: list[TableSpec]) -> T.StructType:
    """The part of a body schema that a set of tables reads."""
    paths = [p for t in tables for p in t.body_paths()]
    return prune_schema(schema, paths)


def parse_messages(df: DataFrame, schema: T.StructType, body: str = "body") -> DataFrame:
    """Add the parsed body as struct column ``root`` (wire form of ``schema``).

    The body is parsed once; every table derived from the result reuses it.
    """
    return df.withColumn(ROOT, read_typed(parse_json(F.col(body)), schema))


def derive_table(
    parsed: DataFrame, schema: T.StructType, spec: TableSpec, distinct: bool = True, wired: bool = True
) -> DataFrame:
    """One flat table from messages carrying the parsed body in ``root``.

    ``root`` holds the wire form of ``schema`` (``wired``), or values already
    finished into ``schema`` (as stored by a job's parsed intermediate).

    Each output column is finished as soon as the level it reads is
    available, and only the array of the next level is carried into its
    generator, so no generator copies the whole body per output row.
    """
    types: dict[str, T.DataType] = {ROOT: schema}
    levels = list(spec.levels)
    pending = [c for c in spec.columns if c.kind != "key"]
    done: list[str] = []

    envelope: dict[str, Column] = {name: F.col(name) for name in spec.envelope}
    if spec.identity and "profileId" in envelope:
        wire, dtype = _resolve(spec.identity, types)
        body_id = finish(wire, dtype) if wired else wire
        envelope["profileId"] = F.coalesce(body_id, F.col("profileId"))
    df = parsed.select(*[c.alias(n) for n, c in envelope.items()], ROOT)
    finished_levels: set[str] = set()  # merged levels, whose fields are finished already
    carried = list(spec.envelope)  # envelope, positions and finished outputs
    available = [ROOT]  # level structs still read by later steps

    while True:
        ready = [c for c in pending if c.path.split(".")[0] in available]
        pending = [c for c in pending if c not in ready]
        finished = [_output(c, types, wired and c.path.split(".")[0] not in finished_levels).alias(c.name) for c in ready]
        done += [c.name for c in ready]
        if not levels:
            df = df.select(*carried, *finished)
            break
        lvl = levels.pop(0)
        arr, arr_type = _resolve(lvl.path, types)
        if lvl.merge:
            arr, arr_type = _merged(arr, arr_type, lvl.merge, wired)
            finished_levels.add(lvl.alias)
        if not isinstance(arr_type, T.ArrayType):
            raise TypeError(f"{spec.name}: {lvl.path} is not an array")
        types[lvl.alias] = arr_type.elementType
        needed = {c.path.split(".")[0] for c in pending} | {lv.path.split(".")[0] for lv in levels}
        still = [a for a in available if a in needed]
        # Finish this stage's columns and cut out the next array in one
        # projection, so the generator copies only flat values per row.
        df = df.select(*carried, *still, *finished, arr.alias("_next"))
        carried += [c.name for c in ready]
        if lvl.position:
            gen = F.posexplode_outer("_next").alias(f"{lvl.alias}_pos", lvl.alias)
            df = df.select(*carried, *still, gen)
            carried.append(f"{lvl.alias}_pos")
        else:
            df = df.select(*carried, *still, F.explode_outer("_next").alias(lvl.alias))
        available = still + [lvl.alias]

    outs: dict[str, Column] = {name: F.col(name) for name in done}
    if spec.key is not None:
        message = [unix_millis(c) if c == "req_resp_ts" else c for c in spec.key.message]
        outs[spec.key.name] = element_key(*message, f"{spec.key.level}_pos")
    cols = {**{n: F.col(n) for n in spec.envelope}, **outs}
    df = df.select(*[cols[n].alias(n) for n in spec.output_names()])
    df = _gate(df, spec)
    return df.distinct() if distinct else df


def _merged(parent: Column, dtype: T.StructType, merge: tuple, wired: bool) -> tuple[Column, T.ArrayType]:
    """Sibling arrays of a struct as one array of finished elements, each with its array's name as ``item``."""
    fields: dict[str, T.DataType] = {}
    for name, own in merge:
        fields |= {f: dtype[name].dataType.elementType[f].dataType for f in own}
    element = T.StructType([T.StructField("item", T.StringType()), *(T.StructField(f, t) for f, t in fields.items())])

    def tagged(name: str, own: tuple[str, ...]) -> Column:
        def one(e: Column) -> Column:
            value = {f: finish(e.getField(f), fields[f]) if wired else e.getField(f) for f in own}
            return F.struct(F.lit(name).alias("item"), *[value.get(f, F.lit(None)).cast(t).alias(f) for f, t in fields.items()])

        return F.coalesce(F.transform(parent.getField(name), one), F.array().cast(T.ArrayType(element)))

    present = lambda e: F.coalesce(*[e.getField(f).cast("string") for f in fields]).isNotNull()
    return F.filter(F.concat(*[tagged(name, own) for name, own in merge]), present), T.ArrayType(element)


def _output(c: Out, types: dict[str, T.DataType], wired: bool = True) -> Column:
    wire, dtype = _resolve(c.path, types)
    value = finish(wire, dtype) if wired else wire
    if c.kind == "value":
        return value
    if c.kind == "json":
        return F.to_json(value)
    if c.kind == "date_parts":
        return date_from_parts(wire)
    raise ValueError(f"unknown column kind {c.kind}")


def derive_tables(
    df: DataFrame, schema: T.StructType, specs: list[TableSpec], body: str = "body"
) -> dict[str, DataFrame]:
    """Several tables from one parse of the bodies (each still its own plan)."""
    narrowed = needed_schema(schema, specs)
    parsed = parse_messages(df, narrowed, body)
    return {s.name: derive_table(parsed, narrowed, s) for s in specs}


def _gate(df: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.gate is None:
        return df
    if spec.gate == ANY:
        own = [c.name for c in spec.columns if c.name not in spec.inherited]
        cond = F.lit(False)
        for name in own:
            cond = cond | F.col(name).isNotNull()
        return df.filter(cond)
    return df.filter(F.col(spec.gate).isNotNull())


def _resolve(path: str, types: dict[str, T.DataType]) -> tuple[Column, T.DataType]:
    head, *rest = path.split(".")
    col = F.col(head)
    dtype = types[head]
    for name in rest:
        if not isinstance(dtype, T.StructType):
            raise TypeError(f"{path}: cannot take field {name} of {dtype.simpleString()}")
        dtype = dtype[name].dataType
        col = col.getField(name)
    return col, dtype
