"""Evaluate the rights that a policy grants to a user.

A *user attribute* records that a profile ``field`` contains a ``value`` or, if the value is null,
that the field is non-empty. Each policy node either fails or passes with a set of rights:

===================================  ==========================================================
``contains field value...``          passes if the profile has one of the values in the field
``tells field...``                   passes if the profile has a value in each of the fields
``yield right...``, ``yield-all``    pass with the listed rights and all rights, respectively
``owner-full-ro-all field value...`` all rights for a match, read and execute for anyone else
``if test then [else]``              the result of the selected branch
``and``, ``or``, ``not``             boolean logic, with the rights of the arguments that pass
``true``, ``false``                  always pass and always fail, respectively
===================================  ==========================================================

A policy that is malformed or uses any other function grants no rights.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    lit,
    reverse,
    struct,
    transform,
    when,
)

from stowline.functions import attributes
from stowline.functions.paths import drop_leading_segments
from stowline.functions.policy import ALL_RIGHTS

USER_ATTRIBUTES_TYPE = "array<struct<field: string, value: string>>"

_VALUE_TESTS = ("contains", "owner-full-ro-all")
_LOGICAL_OPERATORS = ("if", "and", "or", "not", "true", "false")
_FUNCTIONS = (*_VALUE_TESTS, "tells", "yield", "yield-all", *_LOGICAL_OPERATORS)
_READ_ONLY = ["R", "X"]


def _build_user_attribute(field: Column, value: Column | None) -> Column:
    return struct(field.alias("field"), lit(value).cast("string").alias("value"))


def empty_user_attributes() -> Column:
    """Return an empty array of user attributes."""
    return array().cast(USER_ATTRIBUTES_TYPE)


def extract_user_attributes(profile: Column) -> Column:
    """Extract the distinct user attributes from a profile."""

    def extract_field_attributes(entry: Column) -> Column:
        values = array_distinct(array_compact(entry["value"]))
        attrs = transform(
            values, lambda value: _build_user_attribute(entry["key"], value)
        )
        return when(
            array_size(attrs) > 0,
            array_append(attrs, _build_user_attribute(entry["key"], None)),
        )

    attrs_by_field = array_compact(
        transform(attributes.deduplicate_entries(profile), extract_field_attributes)
    )
    return coalesce(flatten(attrs_by_field), empty_user_attributes())


def _get_node_attributes(node: Column) -> Column:
    values = node["values"]
    accepted_values = array_compact(drop_leading_segments(values, 1))
    return when(
        node["f"].isin(*_VALUE_TESTS),
        transform(
            accepted_values, lambda value: _build_user_attribute(get(values, 0), value)
        ),
    ).when(
        node["f"] == "tells",
        transform(values, lambda field: _build_user_attribute(field, None)),
    )


def compile_rules(nodes: Column) -> Column:
    """Compile nodes into rules for ``evaluate_rights``; empty if malformed or unsupported."""
    is_supported = forall(
        nodes["f"], lambda name: name.isNull() | name.isin(*_FUNCTIONS)
    )
    rules = transform(
        reverse(nodes),
        lambda node: struct(
            node["f"].alias("f"),
            coalesce(node["values"], array()).alias("values"),
            coalesce(_get_node_attributes(node), empty_user_attributes()).alias(
                "tests"
            ),
        ),
    )
    return when(is_supported, rules).otherwise(array())


def get_referenced_attributes(rules: Column) -> Column:
    """Return the distinct user attributes that a policy's result can depend on."""
    return array_distinct(flatten(rules["tests"]))


def _evaluate_rule(
    rule: Column, arg_results: Column, user_attributes: Column
) -> Column:
    """Return the rights that a node grants if it passes, or null if it fails."""
    pass_without_rights = array().cast("array<string>")
    all_rights = lit(list(ALL_RIGHTS))
    has_match = arrays_overlap(rule["tests"], user_attributes)
    passing_results = array_compact(arg_results)
    first_result = get(arg_results, 0)
    results_by_function = {
        "contains": when(has_match, pass_without_rights),
        "tells": when(
            array_size(array_except(rule["tests"], user_attributes)) == 0,
            pass_without_rights,
        ),
        "yield": rule["values"],
        "yield-all": all_rights,
        "owner-full-ro-all": when(has_match, all_rights).otherwise(lit(_READ_ONLY)),
        "if": get(arg_results, when(first_result.isNotNull(), 1).otherwise(2)),
        "and": flatten(arg_results),
        "or": when(array_size(passing_results) > 0, flatten(passing_results)),
        "not": when(first_result.isNull(), pass_without_rights),
        "true": pass_without_rights,
    }
    case_expr = when(rule["f"].isNull(), None)
    for function, result in results_by_function.items():
        case_expr = case_expr.when(rule["f"] == function, result)
    return case_expr


def evaluate_rights(rules: Column, user_attributes: Column) -> Column:
    """Return the rights granted to a user with the given attributes, as a string of letters."""

    # The rules are in reverse depth-first order, so the results of a node's arguments are always
    # on top of the stack.
    def apply_rule(stack: Column, rule: Column) -> Column:
        num_args = array_size(rule["values"])
        result = _evaluate_rule(rule, F.slice(stack, 1, num_args), user_attributes)
        return concat(array(result), drop_leading_segments(stack, num_args))

    root_result = get(
        aggregate(rules, array().cast("array<array<string>>"), apply_rule), 0
    )
    return concat_ws("", array_intersect(lit(list(ALL_RIGHTS)), root_result))
