"""Config-driven masking of raw payloads and headers.

Rules (service, JSON path or ``headers.<name>``, action, characters kept) are
a small configuration table, read on the driver and turned into built-in
expressions: an object on the way to a masked value is read as a map of
variants, its named fields are replaced, and it becomes an object again.
Numbers pass through as marked strings, so that each keeps its text however
many digits it has.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlog.functions.json import is_json_object, parse_json

#: Strength of each action: on one path the strongest applies.
ACTION_RANK = {"redact": 3, "hash": 2, "mask": 1}


@dataclass(frozen=True)
class Rule:
    action: str
    keep_last: int

    def stronger(self, other: Rule | None) -> Rule:
        """The rule that hides more; of two masks that which keeps fewer characters."""
        return max(self, other or self, key=lambda r: (ACTION_RANK[r.action], -r.keep_last))


@dataclass
class Node:
    """The rules for one place of a document and, by field name or ``*``, for places below it."""
    rule: Rule | None = None
    below: dict[str, Node] = field(default_factory=dict)


@dataclass
class Rules:
    payload: Node = field(default_factory=Node)
    headers: dict[str, Rule] = field(default_factory=dict)


def parse_path(text: str) -> tuple[str, ...]:
    """``$.a.b[*].c`` -> ("a", "b", "*", "c")."""
    return tuple(name or "*" for name in re.findall(r"\.([^.\[\]]+)|\[\*\]", text.strip().removeprefix("$")))


def load_rules(rules: DataFrame) -> dict[str, Rules]:
    """Active rules by service, those of ``*`` included; ``*`` itself serves all other services."""
    active = rules.filter("active").collect()
    out: dict[str, Rules] = {}
    for service in {"*", *(r["service"] for r in active)}:
        found = out[service] = Rules()
        for r in active:
            if r["service"] not in ("*", service):
                continue
            action, target = (r["action"] or "").strip().lower(), r["field_path"].strip()
            if action not in ACTION_RANK:
                raise ValueError(f"unknown masking action {r['action']!r} in rule {r['rule_id']}")
            rule = Rule(action, max(r["keep_last"] or 0, 0))
            if target.lower().startswith("headers."):
                name = target.split(".", 1)[1].lower()
                found.headers[name] = rule.stronger(found.headers.get(name))
            else:
                node = found.payload
                for name in parse_path(target):
                    node = node.below.setdefault(name, Node())
                node.rule = rule.stronger(node.rule)
    return out


def _hidden(text: Column, rule: Rule) -> Column:
    """``text`` after a rule; null stays null."""
    if rule.action == "redact":
        return F.lit(None).cast("string")
    if rule.action == "hash":
        return F.sha2(text, 256)
    covered = F.greatest(F.length(text) - rule.keep_last, F.lit(0))
    return F.concat(F.repeat(F.lit("*"), covered), F.substring(text, covered + 1, F.length(text)))


#: A number of a JSON text, with all that stands between it and the number before; quantifiers never backtrack.
_NUMBER = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-]|\s*+:)')


def _mark_numbers(text: Column, mark: Column) -> Column:
    """A JSON text whose numbers are strings that start with ``mark`` and a colon."""
    return F.regexp_replace(text, F.lit(_NUMBER), F.concat(F.lit('$1"'), mark, F.lit(':$2"')))


def _unmark_numbers(json: Column, mark: Column) -> Column:
    """The numbers again; no control character stands in a JSON text, so one can hold the place of a mark."""
    return F.regexp_replace(F.replace(json, F.concat(F.lit('"'), mark, F.lit(":")), F.lit("\x01")), '\x01([^"]*+)"', "$1")


def _text(value: Column, mark: Column | None = None) -> Column:
    """A string's characters, the compact JSON of any other value, null for a JSON null."""
    json = F.to_json(value) if mark is None else _unmark_numbers(F.to_json(value), mark)
    return F.when(json.startswith('"'), F.try_variant_get(value, "$", "string")).when(json != "null", json)


def _masked(value: Column, node: Node, mark: Column) -> Column:
    """A variant with the rules of ``node`` applied, those of inner places first."""
    names = {name: child for name, child in node.below.items() if name != "*"}
    if names:
        def replaced(key: Column, inner: Column) -> Column:
            out = inner
            for name, child in names.items():
                out = F.when(key == name, _masked(inner, child, mark)).otherwise(out)
            return out

        fields = F.try_variant_get(value, "$", "map<string,variant>")
        value = F.when(fields.isNotNull(), F.to_variant_object(F.transform_values(fields, replaced))).otherwise(value)
    if "*" in node.below:
        items = F.try_variant_get(value, "$", "array<variant>")
        value = F.when(items.isNotNull(), F.to_variant_object(F.transform(items, lambda x: _masked(x, node.below["*"], mark)))).otherwise(value)
    if node.rule:
        value = F.coalesce(_hidden(_text(value, mark), node.rule).cast("variant"), F.parse_json(F.lit("null")))
    return value


def _by_service(config: dict[str, Rules], service: Column, of: Callable[[Rules], Column]) -> Column:
    """The expression of each row's service."""
    out = of(config["*"])
    for name in sorted(set(config) - {"*"}):
        out = F.when(service == name, of(config[name])).otherwise(out)
    return out


def mask_payloads(config: dict[str, Rules], service: str = "service", payload: str = "payload") -> Column:
    """Masked payloads as compact JSON.

    Null where a payload is no JSON object or repeats a key: such a text has
    no single value to mask.  Values that no rule hides stay as they were.
    """
    mark = F.md5(payload)  # no text contains its own hash
    document = F.transform(F.array(parse_json(_mark_numbers(F.col(payload), mark))), lambda v: F.when(
        is_json_object(v), _unmark_numbers(F.to_json(_by_service(config, F.col(service), lambda rules: _masked(v, rules.payload, mark))), mark)))
    return document[0]


def mask_headers(config: dict[str, Rules], service: str = "service", headers: str = "headers") -> Column:
    """Headers with values masked by name, upper or lower case."""
    def masked(rules: Rules) -> Column:
        def one(header: Column) -> Column:
            value = header["value"]
            for name, rule in rules.headers.items():
                value = F.when(F.lower(header["name"]) == name, _hidden(header["value"], rule)).otherwise(value)
            return F.struct(header["name"].alias("name"), value.alias("value"))

        return F.transform(headers, one)

    return _by_service(config, F.col(service), masked)


def _ruled(node: Node, path: str = "$") -> list[tuple[str, Rule]]:
    """Every place with a rule of its own, by path."""
    below = [x for name, child in node.below.items() for x in _ruled(child, path + ("[*]" if name == "*" else f".{name}"))]
    return [(path, node.rule), *below] if node.rule else below


def field_action(config: dict[str, Rules], service: str = "service", path: str = "field_path") -> Column:
    """The strongest action that reaches the field at ``path``, on itself or on what holds it; null if none does."""
    field = F.col(path)

    def strength(rules: Rules) -> Column:
        found = [F.when((field == p) | field.startswith(f"{p}.") | field.startswith(f"{p}["), ACTION_RANK[r.action]) for p, r in _ruled(rules.payload)]
        found += [F.when(field == f"headers.{name}", ACTION_RANK[r.action]) for name, r in rules.headers.items()]
        return F.array_max(F.array(F.lit(None).cast("int"), *found))

    names = F.array(*[F.lit(a) for a in sorted(ACTION_RANK, key=ACTION_RANK.get)])
    return F.get(names, _by_service(config, F.col(service), strength) - 1)


def _texts_at(value: Column, path: tuple[str, ...]) -> Column:
    """The texts of all values on a path, in order; null for one that is absent."""
    if not path:
        return F.array(_text(value))
    if path[0] == "*":
        found = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda x: _texts_at(x, path[1:]))
        return F.flatten(F.filter(found, lambda x: x.isNotNull()))
    return _texts_at(F.try_variant_get(value, "$", "map<string,variant>")[path[0]], path[1:])


def _kept_raw(before: Column, after: Column, rule: Rule) -> Column:
    """Whether a value that the rule hides is still there."""
    if rule.action == "redact":
        return after.isNotNull()
    same = F.coalesce(before == after, F.lit(False))
    return same if rule.action == "hash" else same & (F.length(before) > rule.keep_last) & ~before.startswith("*")


def _paths(node: Node, path: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], Rule]]:
    """Masked paths that lie in no other masked value."""
    return [(path, node.rule)] if node.rule else [x for name, child in node.below.items() for x in _paths(child, (*path, name))]


def keeps_raw_values(config: dict[str, Rules], service: str, payload: str, masked_payload: str, headers: str, masked_headers: str) -> Column:
    """Whether any masked path or header of a row still has its raw value."""
    def leak(before: Column, after: Column, test: Callable[[Column, Column], Column]) -> Column:
        pairs = F.zip_with(before, after, test)
        return F.coalesce(F.exists(pairs, lambda found: found), F.lit(False))

    def leaks(rules: Rules, before: Column, after: Column) -> Column:
        found = F.lit(False)
        for path, rule in _paths(rules.payload):
            found |= leak(_texts_at(before, path), _texts_at(after, path), lambda x, y: _kept_raw(x, y, rule))
        for name, rule in rules.headers.items():
            found |= leak(F.col(headers), F.col(masked_headers), lambda x, y: (F.lower(x["name"]) == name) & _kept_raw(x["value"], y["value"], rule))
        return found

    both = F.array(F.struct(parse_json(payload).alias("before"), parse_json(masked_payload).alias("after")))
    return F.transform(both, lambda d: _by_service(config, F.col(service), lambda rules: leaks(rules, d["before"], d["after"])))[0]
