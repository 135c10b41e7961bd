"""Reference implementation of the listing file import, using Python's JSON decoder."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_DECODER = json.JSONDecoder(parse_constant=int)


def parse_complete_elements(content: bytes) -> tuple[list, bool]:
    """Return the JSON array elements before the first error, and whether the array is valid."""
    text = content.decode(errors="surrogateescape")
    elements = []
    offset = _WHITESPACE_PATTERN.match(text).end()
    if re.fullmatch(r"\[[ \t\n\r]*\][ \t\n\r]*", text[offset:]):
        return [], True
    while text[offset : offset + 1] == ("," if elements else "["):
        start = _WHITESPACE_PATTERN.match(text, offset + 1).end()
        try:
            element, end = _DECODER.raw_decode(text, start)
            text[start:end].encode()
        except ValueError:
            return elements, False
        elements.append(element)
        offset = _WHITESPACE_PATTERN.match(text, end).end()
    return elements, bool(elements) and text[offset:].rstrip(" \t\n\r") == "]"


def _is_record(element: object) -> bool:
    if not isinstance(element, dict) or element.get("objectpolicy") is None:
        return False
    required_values = (
        element.get(key) for key in ("oid", "parentoid", "name", "action", "tstamp")
    )
    types = {"size": int, "isfile": bool, "isdir": bool}
    return (
        all(isinstance(value, str) for value in required_values)
        and all(
            type(element.get(key)) in (expected, type(None))
            for key, expected in types.items()
        )
        and bool(re.fullmatch("[0-9a-fA-F]{1,16}", element["tstamp"]))
        and int(element["tstamp"], 16) < 2**63
    )


def reference_catalog(files: Mapping[str, bytes]) -> list[tuple]:
    rows = []
    for listing, content in files.items():
        elements, is_valid = parse_complete_elements(content)
        for position, record in enumerate(elements, 1):
            if not _is_record(record):
                continue
            security = (
                record["security"] if isinstance(record.get("security"), dict) else {}
            )
            banner = [
                security.get(key) for key in ("label", "foreground", "background")
            ]
            label = (
                banner[0] if all(isinstance(value, str) for value in banner) else None
            )
            is_folder = not record.get("isfile") or bool(record.get("isdir"))
            source = record["oid"], listing, position, not is_valid
            string_fields = record["parentoid"], record["name"], record["action"]
            metadata = int(record["tstamp"], 16), record.get("size"), is_folder, label
            rows.append((*source, *string_fields, *metadata))
    latest = {
        row[0]: row for row in sorted(rows, key=lambda row: (row[7], row[1], row[2]))
    }
    return sorted(latest.values(), key=repr)
