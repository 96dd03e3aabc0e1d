"""Brute-force, Spark-free versions of the entity tables, for tests.

Messages are read with pyarrow, bodies with Python's ``json`` module (keys
compared exactly, a repeated key anywhere rejects the body), leaves are
typed one by one and arrays are walked with plain loops.  Only the table
declarations are shared with the library, so these results check the
Spark plans' semantics independently.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

import pyarrow.parquet as pq

from flatlog.operators.normalize import ROOT, TableSpec

UTC = dt.timezone.utc


class DuplicateKey(ValueError):
    pass


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise DuplicateKey(k)
        out[k] = v
    return out


def _no_constants(name):
    raise ValueError(name)


def parse_object(body):
    """The body as a dict, or None unless it is a JSON object with unique keys."""
    if body is None or isinstance(body, dict):
        return body
    try:
        doc = json.loads(body, parse_float=Decimal, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def t_string(v):
    if isinstance(v, Decimal) and v == v.to_integral_value():
        v = int(v)  # 500.0 is the integer 500
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return v if isinstance(v, str) else None


def t_bool(v):
    if isinstance(v, bool):
        return v
    if v == "true":
        return True
    if v == "false":
        return False
    return None


def t_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() and "E" not in str(v).upper() else None
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        return int(v)
    return None


def t_decimal(v, scale):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(v.strip()) if isinstance(v, str) else Decimal(v)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    with localcontext(prec=100):
        q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return q if len(q.as_tuple().digits) <= 38 else None


def t_date(v):
    if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    return None


def t_timestamp(v):
    """Epoch microseconds of an ISO-8601 text; zone-less means UTC."""
    if not isinstance(v, str) or not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    text = v.replace("Z", "+00:00")
    m = re.match(r"^(.*?\.)([0-9]+)(.*)$", text)
    if m:
        text = m.group(1) + m.group(2)[:6].ljust(6, "0") + m.group(3)
    try:
        ts = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return round((ts - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))


def typed(v, dtype):
    from pyspark.sql import types as T

    if isinstance(dtype, T.StringType):
        return t_string(v)
    if isinstance(dtype, T.BooleanType):
        return t_bool(v)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return t_int(v)
    if isinstance(dtype, T.DecimalType):
        return t_decimal(v, dtype.scale)
    if isinstance(dtype, T.DateType):
        return t_date(v)
    if isinstance(dtype, T.TimestampType):
        return t_timestamp(v)
    if isinstance(dtype, T.ArrayType):
        if not isinstance(v, list):
            return None
        return [typed(e, dtype.elementType) for e in v]
    if isinstance(dtype, T.StructType):
        if not isinstance(v, dict):
            return None
        return {f.name: typed(v.get(f.name), f.dataType) for f in dtype.fields}
    raise TypeError(dtype)


def date_from_parts(v):
    if not isinstance(v, dict):
        return None
    parts = []
    for name in ("year", "month", "day"):
        x = v.get(name)
        if isinstance(x, str) and re.fullmatch(r"-?[0-9]+", x):
            x = int(x)
        x = t_int(x)
        if x is None:
            return None
        parts.append(x)
    try:
        return dt.date(*parts)
    except ValueError:
        return None


def key(*parts):
    items = [None if p is None else str(p) for p in parts]
    return hashlib.sha256(json.dumps(items, separators=(",", ":"), ensure_ascii=False).encode()).hexdigest()


def read_messages(path):
    """Log rows as dicts; timestamps as epoch microseconds."""
    table = pq.read_table(path)
    cols = table.column_names
    out = []
    ts_idx = cols.index("req_resp_ts")
    import pyarrow as pa

    micros = table.column(ts_idx).cast(pa.timestamp("us", tz="UTC")).cast(pa.int64()).to_pylist()
    for i, row in enumerate(table.to_pylist()):
        row["req_resp_ts"] = micros[i]
        out.append(row)
    return out


def _get(node, names):
    for n in names:
        if not isinstance(node, dict):
            return None
        node = node.get(n)
    return node


def route_ok(row, route, dated=True):
    if row["direction"] != route.direction:
        return False
    if route.method is not None and row["httpMethod"] != route.method:
        return False
    if row["uri"] is None or re.search(route.pattern, row["uri"]) is None:
        return False
    if dated and not (route.valid_from <= row["dt"] <= route.valid_to):
        return False
    return True


def tagged_elements(parent, dtype, merge):
    """Elements of sibling arrays that have some value, with their array's name as ``item``; their type."""
    from pyspark.sql import types as T

    out, fields = [], {"item": T.StringType()}
    for name, own in merge:
        element = dtype[name].dataType.elementType
        fields |= {f: element[f].dataType for f in own}
        arr = _get(parent, [name])
        for e in arr if isinstance(arr, list) else []:
            values = {f: _get(e, [f]) for f in own}
            if any(typed(v, fields[f]) is not None for f, v in values.items()):
                out.append({"item": name, **values})
    return out, T.StructType([T.StructField(f, t) for f, t in fields.items()])


def table_rows(messages, endpoint, spec: TableSpec, schema):
    """The set of output tuples of ``spec`` (timestamps as epoch micros)."""
    from pyspark.sql import types as T

    rows = set()
    for m in messages:
        if not route_ok(m, endpoint.route):
            continue
        doc = parse_object(m["body"])
        if doc is None:
            continue
        # Each combination: {alias: element}, {alias_pos: index}
        combos = [({ROOT: doc}, {}, {ROOT: schema})]
        for lvl in spec.levels:
            head, *rest = lvl.path.split(".")
            nxt = []
            for elems, pos, types in combos:
                arr = _get(elems[head], rest)
                t = types[head]
                for name in rest:
                    t = t[name].dataType
                if lvl.merge:
                    arr, et = tagged_elements(arr, t, lvl.merge)
                else:
                    et = t.elementType
                items = list(enumerate(arr)) if isinstance(arr, list) and arr else [(None, None)]
                for i, e in items:
                    nxt.append(({**elems, lvl.alias: e}, {**pos, lvl.alias: i}, {**types, lvl.alias: et}))
            combos = nxt
        for elems, pos, types in combos:
            out = {}
            for c in spec.columns:
                if c.kind == "key":
                    continue
                head, *rest = c.path.split(".")
                v = _get(elems[head], rest)
                t = types[head]
                for name in rest:
                    t = t[name].dataType
                if c.kind == "value":
                    out[c.name] = typed(v, t)
                elif c.kind == "json":
                    tv = typed(v, t)
                    out[c.name] = None if tv is None else json.dumps(tv, separators=(",", ":"), ensure_ascii=False)
                elif c.kind == "date_parts":
                    out[c.name] = date_from_parts(v)
            if spec.key is not None:
                message = [m[c] if c != "req_resp_ts" or m[c] is None else m[c] // 1000 for c in spec.key.message]
                out[spec.key.name] = key(*message, pos.get(spec.key.level))
            env = {n: m[n] for n in spec.envelope}
            if spec.identity:
                head, *rest = spec.identity.split(".")
                body_id = t_string(_get(elems[head], rest))
                if body_id is not None:
                    env["profileId"] = body_id
            if spec.gate is not None:
                if spec.gate == "*any*":
                    own = [c.name for c in spec.columns if c.name not in spec.inherited]
                    if all(out.get(n) is None for n in own):
                        continue
                elif out.get(spec.gate) is None:
                    continue
            merged = {**env, **out}
            rows.add(tuple(_hashable(merged[n]) for n in spec.output_names()))
    return rows


def _hashable(v):
    if isinstance(v, list):
        return tuple(_hashable(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _hashable(x)) for k, x in v.items())
    return v


def spark_rows(df):
    """Collected rows with timestamps as epoch micros (session time zone free)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return {tuple(_hashable(v) for v in r) for r in df.select(*cols).collect()}
