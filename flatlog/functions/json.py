"""Lenient, exact typing of JSON message bodies, evaluated inside the JVM.

A body is parsed once into a VARIANT with ``try_parse_json``; that rejects
malformed text and objects that repeat a key at any depth.  The variant is
then cast to a *wire* type in which every leaf is read leniently:

* string leaves stay VARIANT, so an object or array sent where text belongs
  can be told apart from real text;
* boolean, integer, decimal, date and timestamp leaves are read as text
  (a JSON ``true`` reads as ``"true"``, a number as its digits).

Each leaf is finished into its declared type only when it is projected, with
strict rules: booleans accept ``true``/``false`` only, integers need integer
digits, dates need ``YYYY-MM-DD``, decimals round half-up to their scale and
zone-less timestamps are read as UTC whatever the session time zone.  A leaf
that does not fit becomes null without touching its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)

#: Texts that an object, array, boolean or number with a fraction or exponent can read as.
OTHER_TYPES = r"^([{\[]|true$|false$|NaN$|-?Infinity$|-?[0-9]+([.E]|$))"


def parse_json(body: Column | str) -> Column:
    """VARIANT of a JSON text, or null when it is not well-formed JSON.

    Objects that repeat a key (at any depth) are rejected as well, and so is
    text after the value: the parser alone would ignore it, so it is given an
    array that ends with the text's hash, and must have read that far.  No text
    contains its own hash.
    """
    text = _col(body)
    end = F.md5(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    value = lambda v: F.when((F.try_variant_get(v, "$[1]", "string") == end) & F.try_variant_get(v, "$[2]", "variant").isNull(),
                             F.try_variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(whole), value)[0]


def is_json_object(variant: Column) -> Column:
    """True when a parsed variant holds a JSON object."""
    return F.coalesce(F.startswith(F.schema_of_variant(variant), F.lit("OBJECT")), F.lit(False))


def wire_type(dtype: T.DataType) -> T.DataType:
    """The lenient type a declared type is read as before finishing."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, wire_type(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(wire_type(dtype.elementType), True)
    if isinstance(dtype, T.StringType):
        return T.VariantType()
    return T.StringType()


def read_typed(variant: Column, schema: T.StructType) -> Column:
    """Cast a parsed body to the wire form of ``schema`` (null unless an object)."""
    return F.try_variant_get(variant, "$", wire_type(schema).simpleString())


def parse_body(body: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text straight into the wire form of ``schema``."""
    return read_typed(parse_json(body), schema)


def finish(wire: Column, dtype: T.DataType) -> Column:
    """Turn a wire-typed value into ``dtype`` with the strict leaf rules.

    Structs and arrays are finished field by field and element by element.
    """
    if isinstance(dtype, T.StructType):
        fields = [finish(wire.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(wire.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(wire, lambda e: finish(e, dtype.elementType))
    if isinstance(dtype, T.StringType):
        # Strings, and integers as their digits; a decimal of scale 0 is an integer beyond 64 bits.
        # Only text that another type could give as well needs a look at the type, which takes longer.
        text = F.try_variant_get(wire, "$", "string")
        plain = F.schema_of_variant(wire).rlike(r"^(STRING|BIGINT|DECIMAL\([0-9]+,0\))$")
        return F.when(~text.rlike(OTHER_TYPES) | plain, text)
    if isinstance(dtype, T.BooleanType):
        return F.when(wire == "true", F.lit(True)).when(wire == "false", F.lit(False))
    if isinstance(dtype, _INTEGRAL):
        return F.when(wire.rlike(r"^-?[0-9]+$"), wire.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return wire.try_cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.when(wire.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), wire.try_cast(T.DateType()))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        zoned = wire.rlike(r"[T ][0-9:.]+(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
        # A date alone is its first instant.
        utc = F.when(zoned, wire).when(F.length(wire) == 10, F.concat(wire, F.lit("T00:00:00Z"))).otherwise(F.concat(wire, F.lit("Z")))
        return F.when(wire.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), utc.try_cast(T.TimestampType()))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return wire.try_cast(dtype)
    raise TypeError(f"unsupported body type {dtype.simpleString()}")


#: Reader options under which only standard JSON is read.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_well_formed(text: Column) -> Column:
    """Whether a text is one JSON value; repeated keys are allowed.

    As in ``parse_json``, the text's hash follows it in an array, to find text
    after the value.
    """
    end = F.md5(text)
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == end), F.lit(False))


def body_failure(body: Column | str) -> Column:
    """Why a body cannot be read as a JSON object, or null when it can.

    Kinds: ``null``, ``empty`` (empty or white space only), ``invalid`` (not
    well-formed), ``not_object`` (well-formed, not an object) and
    ``duplicate_key`` (an object or array repeating a key at any depth).
    """
    text = _col(body)
    variant = parse_json(text)
    well_formed = is_well_formed(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.rlike(r"^\s*$"), F.lit("empty"))
        .when(variant.isNotNull() & is_json_object(variant), F.lit(None).cast("string"))
        .when(variant.isNotNull(), F.lit("not_object"))
        .when(well_formed, F.lit("duplicate_key"))
        .otherwise(F.lit("invalid"))
    )


def parse_failed(body: Column | str) -> Column:
    """True when a non-null body is not a JSON object with unique keys."""
    text = _col(body)
    variant = parse_json(text)
    return text.isNotNull() & ~(variant.isNotNull() & is_json_object(variant))


def prune_schema(schema: T.StructType, paths: list[tuple[str, ...]]) -> T.StructType:
    """Keep only the fields on ``paths`` (tuples of field names through arrays).

    Reading a narrower type makes the variant cast cheaper; Spark cannot prune
    a variant cast on its own.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for name in path:
            node = node.setdefault(name, {})
    return _prune(schema, tree)


def _prune(dtype: T.DataType, tree: dict) -> T.DataType:
    if not tree:
        return dtype
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_prune(dtype.elementType, tree), True)
    if isinstance(dtype, T.StructType):
        fields = []
        for f in dtype.fields:
            if f.name in tree:
                fields.append(T.StructField(f.name, _prune(f.dataType, tree[f.name]), True))
        missing = set(tree) - {f.name for f in dtype.fields}
        if missing:
            raise KeyError(f"fields {sorted(missing)} are not in the body schema")
        return T.StructType(fields)
    raise KeyError(f"cannot descend into {dtype.simpleString()}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
