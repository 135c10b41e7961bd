"""Convert markings and allow lists to policies in bulk, without calling the conversion service.

Policies follow the template seen in the service's logged responses::

    (if (or <a condition per writer>) (yield C R U D) (if (or <a condition per reader>) (yield R)))

The marking determines the banner and is preserved as the original policy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    get_json_object,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from stowline.errors import SettingsError
from stowline.functions import jsontext
from stowline.functions.outcomes import first_matching_label

MAX_CLASSIFICATIONS = 200

# The profile field that lists a user's principals, and the rights of writers and readers.
PRINCIPAL_FIELD = "share"
WRITER_RIGHTS = "CRUD"
READER_RIGHTS = "R"


def _tree_call(function: str, *arguments: Column) -> Column:
    return format_string(f'{{"f":"{function}","a":[%s]}}', concat_ws(",", *arguments))


def _tree_value(text: Column) -> Column:
    return to_json(struct(text.alias("v")))


def _tree_grant(principals_col: str, rights: str, *otherwise: Column) -> Column:
    field = _tree_value(lit(PRINCIPAL_FIELD))
    conditions = transform(
        principals_col, lambda name: _tree_call("contains", field, _tree_value(name))
    )
    grant = _tree_call("yield", *(_tree_value(lit(right)) for right in rights))
    return _tree_call("if", _tree_call("or", conditions), grant, *otherwise)


def _lisp_call(function: str, *arguments: Column) -> Column:
    return format_string("(%s)", concat_ws(" ", lit(function), *arguments))


def _lisp_grant(principals_col: str, rights: str, *otherwise: Column) -> Column:
    quoted_names = transform(principals_col, jsontext.quoted)
    conditions = transform(
        quoted_names, lambda name: _lisp_call("contains", lit(PRINCIPAL_FIELD), name)
    )
    grant = _lisp_call("yield", lit(list(rights)))
    return _lisp_call("if", _lisp_call("or", conditions), grant, *otherwise)


def read_banners(table: DataFrame) -> dict[str, Sequence[str]]:
    """Collect the complete banners from a manually maintained table, keyed by ``classif``."""
    banner = jsontext.complete_banner(col("security"))
    banners = table.select("classif", banner.alias("banner")).dropna()
    rows = banners.limit(MAX_CLASSIFICATIONS + 1).collect()
    if len(rows) > MAX_CLASSIFICATIONS:
        raise SettingsError(
            f"over {MAX_CLASSIFICATIONS} classifications; is it the right table?"
        )
    return dict(rows)


def with_converted_policies(
    permissions: DataFrame, banners: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``policy_outcome`` and, where it is ``ok``, the fields of a service response.

    ``permissions`` comes from ``with_permissions``. ``banners`` maps each classification in use to
    its label and both colours. Other classifications are rejected as ``unknown_marking``, since
    guessing a banner would mislabel the file.
    """
    marking = col("marking")
    classification = col("classification")
    banner = lit(None).cast("string")
    for name, values in banners.items():
        fields = zip(jsontext.BANNER_FIELDS, values, strict=True)
        banner_json = to_json(
            struct(*(lit(value).alias(field) for field, value in fields))
        )
        banner = when(classification == name, banner_json).otherwise(banner)

    policy_label = concat(lit("converted "), classification)
    requirements = _tree_grant(
        "writers", WRITER_RIGHTS, _tree_grant("readers", READER_RIGHTS)
    )
    policy_columns = {
        "lisp": _lisp_grant(
            "writers", WRITER_RIGHTS, _lisp_grant("readers", READER_RIGHTS)
        ),
        "policy_label": policy_label,
        "security_label": get_json_object(banner, "$.label"),
        "objectpolicy": jsontext.build_object(
            {"label": jsontext.quoted(policy_label), "requirements": requirements}
        ),
        "security": banner,
        "originalobjectpolicy": jsontext.build_object({"acm": jsontext.compact("acm")}),
    }
    outcome = first_matching_label(
        {
            "bad_permissions": ~col("valid"),
            "bad_acm": ~jsontext.is_object(marking),
            "unknown_marking": banner.isNull(),
        },
        "ok",
    )
    is_ok = col("policy_outcome") == "ok"
    return (
        permissions.withColumn("marking", jsontext.parse("acm"))
        .withColumn("classification", jsontext.get_typed_field(marking, "classif"))
        .withColumn("policy_outcome", outcome)
        .withColumns(
            {name: when(is_ok, column) for name, column in policy_columns.items()}
        )
        .drop("marking", "classification")
    )
