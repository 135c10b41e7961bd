"""Load and validate the settings of a job's target store instances."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    from_json,
    lit,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType

from stowline.errors import SettingsError
from stowline.functions import jsontext
from stowline.functions.outcomes import all_matching_labels
from stowline.functions.paths import strip_trailing_slash
from stowline.functions.sizes import size_bytes

# The settings table is maintained by hand, with one row per target. A row count above this
# session config is assumed to mean that the wrong table was passed.
MAX_TARGETS_SETTING = "spark.stowline.maxTargets"
DEFAULT_MAX_TARGETS = "1000"

SIZE_SETTINGS = ("piece_size", "max_size")


def _is_invalid_json(text: Column) -> Column:
    return (text != "") & ~jsontext.is_json(text)


def _is_invalid_banner(text: Column) -> Column:
    return (text != "") & jsontext.banner(jsontext.parse(text)).isNull()


def _is_invalid_override(override: Column) -> Column:
    return _is_invalid_json(override.objectpolicy) | _is_invalid_banner(
        override.security
    )


def check_settings(settings_df: DataFrame) -> DataFrame:
    """Validate each settings row, adding ``problems``, ``usable`` and ``write_url`` columns."""
    root_url = col("root_url")
    validation_errors = all_matching_labels(
        {
            "root_url": (root_url == "") | root_url.contains(" "),
            "objectpolicy": ~jsontext.is_json("objectpolicy"),
            "security": _is_invalid_banner(col("security")),
            "custom": _is_invalid_json(col("custom")),
            "user_override": _is_invalid_override(col("user_override")),
            "prefix_override": _is_invalid_override(col("prefix_override")),
        }
    )
    is_valid = col("problems") == ""
    write_url = concat(strip_trailing_slash(root_url), lit("/write"))
    return settings_df.withColumn("problems", validation_errors).withColumns(
        {"usable": is_valid, "write_url": when(is_valid, write_url)}
    )


def read_sizes(settings_df: DataFrame) -> DataFrame:
    """Parse each size setting as the splitter and joiner do, and flag whether they ``agree``."""
    size_text = col("size_text")
    return (
        settings_df.unpivot("target", list(SIZE_SETTINGS), "setting", "size_text")
        .withColumn("split_bytes", size_bytes(size_text))
        .withColumn("join_bytes", size_bytes(size_text, as_joiner=True))
        .withColumn(
            "agree", coalesce(col("split_bytes") == col("join_bytes"), lit(False))
        )
    )


class Targets:
    """Settings for a small number of targets, embedded in query plans as literals.

    Rows carry only the target name in a ``target`` column. Settings are looked up where they
    are needed, so they are never shuffled.
    """

    def __init__(self, rows: Sequence[Row], schema: StructType) -> None:
        self.rows = sorted(rows, key=lambda row: row.target)
        self._schema = schema

    @classmethod
    def load(
        cls, settings_df: DataFrame, names: Sequence[str] | None = None
    ) -> Targets:
        """Load the named targets, or all by default. Names without a settings row are ignored."""
        selected_df = (
            settings_df
            if names is None
            else settings_df.filter(col("target").isin(list(names)))
        )
        max_targets = int(
            settings_df.sparkSession.conf.get(MAX_TARGETS_SETTING, DEFAULT_MAX_TARGETS)
        )
        rows = selected_df.limit(max_targets + 1).collect()
        if len(rows) > max_targets:
            raise SettingsError(
                f"over {max_targets} targets; name some, or raise {MAX_TARGETS_SETTING}"
            )
        return cls(rows, settings_df.schema)

    @classmethod
    def load_usable(cls, settings_df: DataFrame, names: Sequence[str]) -> Targets:
        """Load the named targets for a write job. Raise ``SettingsError`` if any is invalid."""
        targets = cls.load(check_settings(settings_df), names)
        errors = [
            f"{row.target} ({row.problems})" for row in targets.rows if not row.usable
        ]
        if errors:
            raise SettingsError(f"invalid target settings: {'; '.join(errors)}")
        return targets

    @property
    def names(self) -> list[str]:
        """The sorted target names."""
        return [row.target for row in self.rows]

    @property
    def namespaces(self) -> list[str]:
        """The distinct ids of the namespace folders that contain the targets' user folders."""
        return sorted({row.namespace_oid for row in self.rows})

    def value_of(self, target: str, setting: str) -> str | None:
        """Return a setting's value for one target, or None if the target is unknown."""
        return next((row[setting] for row in self.rows if row.target == target), None)

    def fan_out(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per target, with the target's name in ``target``."""
        return rows.withColumn("target", explode(lit(self.names).cast("array<string>")))

    def setting(self, name: str) -> Column:
        """Return a column that looks up the named setting for each row's ``target``."""
        values_by_target = {
            row.target: row.asDict(recursive=True)[name] for row in self.rows
        }
        map_type = MapType(StringType(), self._schema[name].dataType)
        lookup_map = from_json(lit(json.dumps(values_by_target)), map_type)
        return try_element_at(lookup_map, col("target"))
