"""Object ids and part names for split files."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    concat,
    conv,
    left,
    lit,
    lpad,
    regexp_replace,
    right,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
)

OID_LENGTH = 16

# Parts are named filepart_aaa, filepart_aab and so on; an empty filepart_zzz ends the sequence.
PART_PREFIX = "filepart_"
TERMINATOR = "filepart_zzz"
MAX_PARTS = 17_574

_BASE_26_DIGITS = (string.digits + string.ascii_uppercase)[:26]


def is_oid(text: Column) -> Column:
    """Check whether the text is an object id (16 ASCII alphanumeric characters). False for null."""
    return coalesce(text.rlike(rf"\A[a-zA-Z0-9]{{{OID_LENGTH}}}\z"), lit(False))


def derive_oid(*key_cols: Column | str) -> Column:
    """Derive a deterministic object id from the object's key columns.

    Tasks that need the same new folder get the same id without coordination, and a retried task
    produces the same ids. Sixteen alphanumeric characters retain 95 bits of the hash.
    """
    digest = unhex(sha2(to_json(struct(*key_cols)), 256))
    return substring(regexp_replace(base64(digest), "[+/=]", ""), 1, OID_LENGTH)


def derive_file_oid(*key_cols: Column | str) -> Column:
    """Derive an id like ``derive_oid``, ending in a digit to avoid collisions with its part ids."""
    return concat(left(derive_oid(*key_cols), lit(OID_LENGTH - 1)), lit("0"))


def derive_part_oid(folder_oid: Column | str, name: Column | str) -> Column:
    """Derive a part id by replacing the end of its folder id with its three-letter name suffix."""
    return concat(left(folder_oid, lit(OID_LENGTH - 3)), right(name, lit(3)))


def is_part_name(name: Column) -> Column:
    """Check whether a file name is a part name or the terminator."""
    return name.rlike(rf"\A{PART_PREFIX}[a-z]{{3}}\z")


def piece_name(number: Column) -> Column:
    """Return the file name for a 1-based part number."""
    digits = lpad(conv((number - 1).cast("string"), 10, 26), 3, "0")
    letters = translate(digits, _BASE_26_DIGITS, string.ascii_lowercase)
    return concat(lit(PART_PREFIX), letters)


def piece_number(name: Column | str) -> Column:
    """Parse the 1-based part number from a part name."""
    digits = translate(substring(name, -3, 3), string.ascii_lowercase, _BASE_26_DIGITS)
    return conv(digits, 26, 10).try_cast("bigint") + 1
