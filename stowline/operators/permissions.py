"""Map a file's Unix owner, group and mode to principals with read and write access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    explode,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from stowline.functions.paths import folder_path, segments
from stowline.functions.sizes import total_bytes
from stowline.functions.text import null_if_empty, readable_number, trimmed

EVERYONE = "group/_everyone"

# Maps each action in a permission document to the column holding its allowed principals.
ACTIONS = {
    "create": "writers",
    "read": "readers",
    "update": "writers",
    "delete": "writers",
}

# Nine permission characters with an optional type prefix (file, directory or socket).
_MODE_PATTERN = r"(?s)\A[-ds]?.{9}\z"
_READ_TRIPLES = ("r--", "r-x", "rw-", "rwx")
_WRITE_TRIPLES = ("-w-", "-wx", "rw-", "rwx")


def _get_principal_mappings(principal_map: DataFrame) -> DataFrame:
    return principal_map.filter(col("principal") != "").select("name", "principal")


def _with_principal(
    df: DataFrame, mapping: DataFrame, name: Column, output_col: str
) -> DataFrame:
    joined = df.join(mapping.toDF("_name", output_col), name == col("_name"), "left")
    return joined.withColumn(output_col, coalesce(output_col, name)).drop("_name")


def with_permissions(
    files: DataFrame, principal_map: DataFrame, everyone: str = EVERYONE
) -> DataFrame:
    """Add ``valid`` and sorted ``readers`` and ``writers`` arrays (null for an invalid mode).

    The three triples of ``file_permissions`` apply to ``file_owner``, ``file_group`` and
    ``everyone``, each replaced by its mapped principal if one exists. Triples with setuid, setgid
    or sticky bits grant no access, and blank names are ignored.
    """
    mapping = _get_principal_mappings(principal_map)
    with_principals = _with_principal(
        files, mapping, null_if_empty(trimmed("file_owner")), "_owner"
    )
    with_principals = _with_principal(
        with_principals, mapping, null_if_empty(trimmed("file_group")), "_group"
    )
    mapped_everyone = (
        mapping.filter(col("name") == everyone).select("principal").scalar()
    )
    with_principals = with_principals.withColumn(
        "_other", coalesce(mapped_everyone, lit(everyone or None))
    )

    mode = col("file_permissions")
    is_valid_mode = coalesce(mode.rlike(_MODE_PATTERN), lit(False))
    triples = {
        "_owner": mode.substr(-9, 3),
        "_group": mode.substr(-6, 3),
        "_other": mode.substr(-3, 3),
    }

    def get_allowed_principals(granting_triples: tuple[str, ...]) -> Column:
        principals = (
            when(triple.isin(*granting_triples), col(principal_col))
            for principal_col, triple in triples.items()
        )
        return when(
            is_valid_mode, sort_array(array_distinct(array_compact(array(*principals))))
        )

    return with_principals.withColumns(
        {
            "valid": is_valid_mode,
            "readers": get_allowed_principals(_READ_TRIPLES),
            "writers": get_allowed_principals(_WRITE_TRIPLES),
        }
    ).drop(*triples)


def permission_document() -> Column:
    """Build the JSON allow lists for a ``with_permissions`` row; null if its mode is invalid."""
    allow_lists = (
        struct(col(principals_col).alias("allow")).alias(action)
        for action, principals_col in ACTIONS.items()
    )
    return when(col("valid"), to_json(struct(*allow_lists)))


def summarize_principal_usage(files: DataFrame, principal_map: DataFrame) -> DataFrame:
    """Return the mapped principal, file count and total bytes for each owner and group in use."""
    roles = create_map(
        lit("owner"), trimmed("file_owner"), lit("group"), trimmed("file_group")
    )
    size = coalesce(readable_number(col("file_size")), lit(0))
    return (
        files.select(explode(roles).alias("role", "name"), size.alias("size"))
        .filter(col("name") != "")
        .groupBy("role", "name")
        .agg(count("*").alias("files"), total_bytes(col("size")).alias("total_bytes"))
        .join(_get_principal_mappings(principal_map), "name", "left")
        .select(
            "role",
            "name",
            col("principal").isNotNull().alias("mapped"),
            coalesce("principal", "name").alias("principal"),
            "files",
            "total_bytes",
        )
    )


def aggregate_folder_permissions(
    file_permissions: DataFrame, everyone: str = EVERYONE
) -> DataFrame:
    """Aggregate the union of file readers and writers per user and folder.

    All files in a ``uniform`` folder have the same permissions, so it can be uploaded under one
    static policy.
    """
    permission_counts = (
        file_permissions.filter("valid")
        .dropna(subset=["user_dn", "path"])
        .groupBy(
            "user_dn",
            folder_path(segments("path")).alias("folder"),
            "readers",
            "writers",
        )
        .agg(count("*").alias("files"))
    )

    def collect_principals(principals_col: str) -> Column:
        # A file has at most three principals. Collecting one set per array index keeps each
        # aggregation buffer no larger than the final result.
        principal_sets = (collect_set(get(principals_col, index)) for index in range(3))
        return sort_array(array_distinct(concat(*principal_sets))).alias(principals_col)

    public_count = when(array_contains("readers", everyone), col("files")).otherwise(0)
    return permission_counts.groupBy("user_dn", "folder").agg(
        F.sum("files").alias("files"),
        collect_principals("readers"),
        collect_principals("writers"),
        F.sum(public_count).alias("public_files"),
        (count("*") == 1).alias("uniform"),
    )
