"""MIME type detection from a file's magic bytes, falling back to its extension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    substring,
    substring_index,
    try_element_at,
    when,
)

from stowline.functions.outcomes import first_matching_label
from stowline.functions.text import ascii_lower

DEFAULT_TYPE = "application/octet-stream"

# Magic bytes at the start of each file format, in hex.
SIGNATURES = {
    "application/pdf": "255044462D",
    "image/png": "89504E470D0A1A0A",
    "image/jpeg": "FFD8FF",
    "application/zip": "504B0304",
    "application/gzip": "1F8B",
}

EXTENSIONS = {
    "txt": "text/plain",
    "csv": "text/csv",
    "json": "application/json",
    "xml": "application/xml",
    "pdf": "application/pdf",
    "png": "image/png",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "zip": "application/zip",
    "gz": "application/gzip",
}


def get_extension(filename: Column) -> Column:
    """Return the lowercase file extension, or null if the name has no dot."""
    return when(filename.contains("."), ascii_lower(substring_index(filename, ".", -1)))


def detect_type_by_content(content: Column) -> Column:
    """Return the MIME type matching the content's magic bytes, or null if none matches."""
    signature_matches = {
        mimetype: substring(content, 1, len(signature) // 2) == bytes.fromhex(signature)
        for mimetype, signature in SIGNATURES.items()
    }
    return first_matching_label(signature_matches, None)


def detect_type_by_name(filename: Column) -> Column:
    """Return the MIME type for the file extension, or null if it is unknown."""
    types_by_extension = create_map(
        *(lit(text) for pair in EXTENSIONS.items() for text in pair)
    )
    return try_element_at(types_by_extension, get_extension(filename))


def mime_type(content: Column, filename: Column) -> Column:
    """Return a file's MIME type, never null. Content takes precedence, as names are often wrong."""
    return coalesce(
        detect_type_by_content(content),
        detect_type_by_name(filename),
        lit(DEFAULT_TYPE),
    )


def get_mime_source(content: Column, filename: Column) -> Column:
    """Return how a file's MIME type was determined: ``content``, ``name`` or ``default``."""
    conditions = {
        "content": detect_type_by_content(content).isNotNull(),
        "name": detect_type_by_name(filename).isNotNull(),
    }
    return first_matching_label(conditions, "default")
