"""Strict JSON text checks as column expressions.

A text is one JSON value (RFC 8259) when ``[<text>,"<end marker>"]`` parses, under
strict parser options, into exactly two elements of which the second is the end
marker: anything after the first value (a second document, stray text) breaks the
array, and the options reject single quotes, NaN and Infinity, leading zeros,
comments and raw control characters. Duplicate object keys are allowed, as the
RFC allows them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks the end of the wrapped text; a landed body never contains it.
END_MARKER = "␟pitwall-end-of-text␟"

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_value(c: Column | str) -> Column:
    """True when the whole text is exactly one JSON value (surrounding white space allowed)."""
    wrapped = F.concat(F.lit("["), _col(c), F.lit(f',"{END_MARKER}"]'))
    parts = F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS)
    ok = parts.isNotNull() & (F.size(parts) == 2) & (F.get(parts, 1) == F.lit(END_MARKER))
    return F.coalesce(ok, F.lit(False))


def is_json_object(c: Column | str) -> Column:
    """True when the whole text is exactly one JSON object."""
    return is_json_value(c) & _col(c).rlike(r"^[ \t\r\n]*\{")
