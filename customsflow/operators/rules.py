"""Ordered business rules as data, compiled into column expressions.

A rule is a row ``(ruleset, priority, field, match, pattern, label)``.  The
tested value is trimmed and upper-cased and compared with the upper-cased
pattern by ``contains``, ``prefix``, ``suffix``, ``equals`` or ``like``
(``%`` any run of characters, ``_`` exactly one).  Accents count and NULL
matches nothing.  The first rule by ascending priority wins, even when a
later rule is longer; rules are never reordered.

Rule tables are control data that people maintain.  Their distinct rules are
read to the driver once and compiled into ``CASE`` expressions that each task
evaluates row by row, so classifying needs no join and no shuffle.
"""

from __future__ import annotations

import weakref
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_TYPES = ("contains", "prefix", "suffix", "equals", "like")


@dataclass(frozen=True)
class Rule:
    priority: int
    field: str
    match: str
    pattern: str
    label: str


_loaded: "weakref.WeakKeyDictionary[DataFrame, dict[str, list[Rule]]]" = weakref.WeakKeyDictionary()


def load_rules(rules: DataFrame, ruleset: str) -> list[Rule]:
    """The rules of one set in priority order (copies of a rule collapse).

    The rule table is read to the driver once per frame; it is control data,
    not data that grows with the shipments.
    """
    by_set = _loaded.get(rules)
    if by_set is None:
        by_set = read_rule_sets(rules)
        _loaded[rules] = by_set
    out = []
    for r in sorted(by_set.get(ruleset, []), key=lambda r: r[1]):
        match = (r[3] or "").strip().lower()
        if match not in MATCH_TYPES:
            raise ValueError(f"rule set {ruleset!r}: unknown match type {r[3]!r}")
        out.append(Rule(int(r[1]), r[2], match, r[4], r[5]))
    priorities = [r.priority for r in out]
    if len(set(priorities)) != len(priorities):
        raise ValueError(f"rule set {ruleset!r}: two different rules share a priority")
    return out


def read_rule_sets(rules: DataFrame) -> dict[str, list]:
    """All distinct rule rows grouped by rule set."""
    rows = rules.select("ruleset", "priority", "field", "match", "pattern", "label").distinct().collect()
    by_set: dict[str, list] = {}
    for r in rows:
        by_set.setdefault(r[0], []).append(r)
    return by_set


def like_to_regex(pattern: str) -> str:
    """Anchored Java regex equal to a LIKE pattern without escapes."""
    parts = ["(?s)^"]
    literal = []

    def flush():
        if literal:
            parts.append("\\Q" + "".join(literal).replace("\\E", "\\E\\\\E\\Q") + "\\E")
            literal.clear()

    for ch in pattern:
        if ch == "%":
            flush()
            if parts[-1] != ".*":
                parts.append(".*")
        elif ch == "_":
            flush()
            parts.append(".")
        else:
            literal.append(ch)
    flush()
    parts.append("\\z")
    return "".join(parts)


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_field(rule: Rule, fields: dict[str, str] | None) -> str:
    name = fields.get(rule.field, rule.field) if fields else rule.field
    return "`" + name.replace("`", "``") + "`"


def rule_sql(rule: Rule, fields: dict[str, str] | None = None, normalized: bool = False) -> str:
    """SQL condition of one rule over its field (NULL for a NULL value).

    With ``normalized`` the field columns already hold trimmed, upper-cased text.
    """
    v = _sql_field(rule, fields) if normalized else f"upper(trim({_sql_field(rule, fields)}))"
    p = f"upper({sql_string(rule.pattern)})"
    if rule.match == "contains":
        return f"contains({v}, {p})"
    if rule.match == "prefix":
        return f"startswith({v}, {p})"
    if rule.match == "suffix":
        return f"endswith({v}, {p})"
    if rule.match == "equals":
        return f"{v} = {p}"
    if rule.match == "like":
        return like_sql(v, rule.pattern.upper())
    raise ValueError(f"unknown match type {rule.match!r}")


def like_sql(v: str, pattern: str) -> str:
    """SQL for ``v LIKE pattern`` (no escape character).

    Patterns made of literal segments and ``%`` become an ordered search:
    the first segment as a prefix, each inner segment found after the
    previous one, the last as a suffix that does not overlap them.  Greedy
    leftmost matching is exact for such patterns and avoids regex
    backtracking on long texts.  Patterns with ``_`` use an anchored regex.
    """
    if "_" in pattern:
        return f"{v} RLIKE {sql_string(like_to_regex(pattern))}"
    parts = pattern.split("%")
    if len(parts) == 1:
        return f"{v} = {sql_string(pattern)}"
    head, inner, tail = parts[0], [p for p in parts[1:-1] if p], parts[-1]
    conds = [f"startswith({v}, {sql_string(head)})"] if head else []
    pos = str(len(head) + 1)
    for seg in inner:
        found = f"locate({sql_string(seg)}, {v}, {pos})"
        conds.append(f"{found} > 0")
        pos = f"({found} + {len(seg)})"
    if tail:
        conds.append(f"endswith({v}, {sql_string(tail)})")
        conds.append(f"length({v}) - {len(tail)} + 1 >= {pos}")
    else:
        conds.append(f"length({v}) + 1 >= {pos}")
    return "(" + " AND ".join(conds) + ")"


def rule_condition(value: Column, match: str, pattern: str) -> Column:
    """Whether the value matches one rule (NULL for a NULL value)."""
    v = F.upper(F.trim(value))
    p = F.upper(F.lit(pattern))
    if match == "contains":
        return v.contains(p)
    if match == "prefix":
        return v.startswith(p)
    if match == "suffix":
        return v.endswith(p)
    if match == "equals":
        return v == p
    if match == "like":
        return v.rlike(like_to_regex(pattern.upper()))
    raise ValueError(f"unknown match type {match!r}")


def first_match(rules: list[Rule], fields: dict[str, str] | None = None, normalized: bool = False) -> Column:
    """Struct ``(label, priority)`` of the first matching rule, NULL if none.

    ``fields`` maps a rule's field name to the column it tests.  The rules
    compile into one SQL ``CASE``, parsed once and evaluated per row.
    """
    if not rules:
        return F.lit(None).cast("struct<label:string,priority:int>")
    branches = " ".join(
        f"WHEN {rule_sql(r, fields, normalized)} THEN named_struct('label', {sql_string(r.label)}, 'priority', {r.priority})"
        for r in rules)
    return F.expr(f"CASE {branches} END")


_RULES_PER_BLOCK = 500


def first_label(rules: list[Rule], fields: dict[str, str] | None = None, normalized: bool = False) -> Column:
    """Label of the first matching rule, NULL if none.

    Long rule sets become blocks, tried in order, so that no generated method
    grows with the number of rules.
    """
    if not rules:
        return F.lit(None).cast("string")
    blocks = []
    for i in range(0, len(rules), _RULES_PER_BLOCK):
        branches = " ".join(f"WHEN {rule_sql(r, fields, normalized)} THEN {sql_string(r.label)}"
                            for r in rules[i:i + _RULES_PER_BLOCK])
        blocks.append(f"CASE {branches} END")
    return F.expr(blocks[0] if len(blocks) == 1 else f"coalesce({', '.join(blocks)})")


# Conditions per array literal in ``all_matches``; smaller arrays keep each
# generated method under the JVM's size limit.
_MATCH_CHUNK = 20


def all_matches(rules: list[Rule], fields: dict[str, str] | None = None, normalized: bool = False) -> Column:
    """Array of the priorities of every matching rule, in priority order."""
    if not rules:
        return F.array().cast("array<int>")
    chunks = []
    for i in range(0, len(rules), _MATCH_CHUNK):
        part = rules[i:i + _MATCH_CHUNK]
        chunks.append("array_compact(array(" + ", ".join(
            f"CASE WHEN {rule_sql(r, fields, normalized)} THEN {r.priority} END" for r in part) + "))")
    return F.expr(chunks[0] if len(chunks) == 1 else "concat(" + ", ".join(chunks) + ")")


def labels(rules: list[Rule]) -> list[str]:
    """Distinct labels in first-appearance order."""
    seen = []
    for r in rules:
        if r.label not in seen:
            seen.append(r.label)
    return seen
