"""Parse object policies from JSON rule trees into flat lists of nodes.

A policy is *well-formed* if it is a JSON object with a string ``label`` and a node
``requirements``. A node is an object with an optional function name ``f``, an optional string
value ``v`` and an optional list of argument nodes ``a``::

    {"label": "own rule", "requirements": {"f": "if", "a": [
        {"f": "contains", "a": [{"v": "email"}, {"v": "ann@example.org"}]},
        {"f": "yield-all"}]}}

Spark has neither recursive types nor recursive expressions, so trees are traversed in Arrow UDFs.
Apply the UDFs to distinct policy texts rather than to every object.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    get,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

# Create, read, update, delete, execute and purge.
ALL_RIGHTS = ("C", "R", "U", "D", "X", "P")

_NODES_TYPE = pa.list_(
    pa.struct(
        {
            "node_path": pa.string(),
            "f": pa.string(),
            "v": pa.string(),
            "values": pa.list_(pa.string()),
            "previous_f": pa.string(),
            "previous_v": pa.string(),
        }
    )
)
_OWNERSHIP_TYPE = pa.struct({"well_formed": pa.bool_(), "owner": pa.string()})


class _Node(NamedTuple):
    path: str = ""
    f: str | None = None
    v: str | None = None
    arguments: list[_Node] | None = None
    previous: _Node | None = None


def _raise_invalid_type(found: object) -> None:
    raise ValueError(f"a policy cannot hold a {type(found).__name__} here")


def _parse_string(value: object) -> str | None:
    if isinstance(value, str):
        # JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode.
        return value if value.isascii() else value.encode(errors="replace").decode()
    return None if value is None else _raise_invalid_type(value)


def _load_json(text: str) -> object:
    """Parse JSON of any depth, falling back to iterative parsing at the recursion limit."""
    decode = json.JSONDecoder(
        parse_constant=_raise_invalid_type, parse_int=float
    ).decode
    try:
        return decode(text)
    except RecursionError:
        pass

    # Decode each array or object as it closes, leaving an "[index]" placeholder in its parent.
    decoded, stack = [], [[]]

    def resolve_placeholder(value: object) -> object:
        return decoded[int(value[0])] if isinstance(value, list) else value

    for token in re.findall(r'"(?:[^"\\]|\\.)*+"|[^"\[\]{}]+|.', text):
        if token in "[{":
            stack.append([])
        stack[-1].append(token)
        if token in "]}":
            container = decode("".join(stack.pop()))
            for key in (
                container if isinstance(container, dict) else range(len(container))
            ):
                container[key] = resolve_placeholder(container[key])
            stack[-1].append(f"[{len(decoded)}]")
            decoded.append(container)
    return resolve_placeholder(decode("".join(stack[-1])))


def _read(policy_text: str | None) -> list[_Node]:
    """Parse a policy into nodes in depth-first order, or an empty list if it is malformed."""
    nodes: list[_Node] = []
    try:
        policy = _load_json(policy_text or "")
        if not isinstance(policy, dict) or _parse_string(policy.get("label")) is None:
            return []
        stack = [("0", policy.get("requirements"), [])]
        while stack:
            path, raw_node, siblings = stack.pop()
            if not isinstance(raw_node, dict) or not isinstance(
                raw_node.get("a"), list | None
            ):
                return []
            raw_args = raw_node.get("a")
            node = _Node(
                path,
                _parse_string(raw_node.get("f")),
                _parse_string(raw_node.get("v")),
                None if raw_args is None else [],
                siblings[-1] if siblings else None,
            )
            siblings.append(node)
            nodes.append(node)
            for index in reversed(range(len(raw_args or ()))):
                stack.append((f"{path}.{index}", raw_args[index], node.arguments))
    except ValueError:
        return []
    return nodes


def _grants_all_rights(node: _Node) -> bool:
    if node.v is not None:
        return False
    if node.arguments is None:
        return node.f == "yield-all"
    rights = {
        arg.v for arg in node.arguments if arg.f is None and arg.arguments is None
    }
    return (
        node.f == "yield"
        and len(node.arguments) == len(rights)
        and rights == set(ALL_RIGHTS)
    )


def _find_owner(nodes: list[_Node]) -> str | None:
    grants = filter(_grants_all_rights, reversed(nodes))
    stack = [grant.previous for grant in grants if grant.previous]
    while stack:
        node = stack.pop()
        arguments = node.arguments or []
        if node.f not in (None, "contains"):
            stack.extend(reversed(arguments))
        elif node.f and len(arguments) > 1 and arguments[1].v is not None:
            return arguments[1].v
    return None


def _node_to_row(node: _Node) -> tuple:
    previous = node.previous or _Node()
    values = node.arguments and [argument.v for argument in node.arguments]
    return node.path, node.f, node.v, values, previous.f, previous.v


@arrow_udf(from_arrow_type(_NODES_TYPE))
def nodes_of(policy_texts: pa.Array) -> pa.Array:
    """Return each policy's nodes in depth-first order, or null if the policy is malformed.

    Each node has its ``node_path`` (e.g. ``0.2.1``), ``f`` and ``v``, the ``v`` of each argument as
    ``values`` (null without an argument list), and the ``f`` and ``v`` of its previous sibling.
    """
    trees = map(_read, policy_texts.to_pylist())
    return pa.array(
        [list(map(_node_to_row, nodes)) or None for nodes in trees], _NODES_TYPE
    )


@arrow_udf(from_arrow_type(_OWNERSHIP_TYPE))
def ownership(policy_texts: pa.Array) -> pa.Array:
    """Return whether each policy is ``well_formed``, and the ``owner`` it grants all rights to.

    Nodes that grant all rights are checked in depth-first order. The owner is the value of the
    first ``contains`` predicate within such a node's previous sibling. The search does not descend
    into ``contains`` nodes or nodes without a function.
    """
    trees = map(_read, policy_texts.to_pylist())
    return pa.array(
        [(bool(nodes), _find_owner(nodes)) for nodes in trees], _OWNERSHIP_TYPE
    )


def extract_identities(nodes: Column) -> Column:
    """Return the distinct pairs of ``field`` and first ``value`` in ``contains`` predicates."""

    def extract_identity(node: Column) -> Column:
        field = get(node["values"], 0)
        value = get(node["values"], 1)
        has_identity = (node["f"] == "contains") & field.isNotNull() & value.isNotNull()
        return when(has_identity, struct(field.alias("field"), value.alias("value")))

    return array_distinct(array_compact(transform(nodes, extract_identity)))
