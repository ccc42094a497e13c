"""Text expressions with the exact splitting, trimming and number-rendering
rules the jobs need.

Spark's own ``split`` keeps trailing empty tokens and its ``trim`` only removes
spaces; the log and sensor formats are defined with the other convention:
trailing empty tokens vanish and trimming removes every character at or below
U+0020.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters at or below U+0020 (spaces, tabs, control characters).
_EDGE_BLANKS = r"\A[\x{0000}-\x{0020}]+|[\x{0000}-\x{0020}]+\z"

# Options that make Spark's JSON reader follow RFC 8259 strictly.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false",
               "allowUnquotedFieldNames": "false", "allowComments": "false",
               "allowNumericLeadingZeros": "false"}


def java_trim(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col, _EDGE_BLANKS, "")


def java_split(col: Column, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty tokens.

    Leading and inner empty tokens stay; an empty string gives one empty
    token, and a string made only of separators gives no tokens.
    """
    esc = re.escape(sep)
    stripped = F.regexp_replace(col, rf"(?:{esc})+\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def double_text(col: Column) -> Column:
    """A double as decimal text with at least one digit after the point.

    ``3`` renders as ``3.0`` and ``-0.5`` as ``-0.5``; NaN renders as ``NaN``.
    """
    return col.cast("double").cast("string")


def json_single_value(col: Column) -> Column:
    """True when the whole text is exactly one RFC 8259 JSON value.

    Wrapping the text in brackets and parsing it as an array rejects unquoted
    keys, single quotes and empty text; the element count rejects several values
    separated by commas. The parser stops at the end of what it was asked for, so
    a text that closes the array itself could go on with anything. As a field
    with another one behind it, such a text hides or breaks that last field.
    """
    followed = F.from_json(F.concat(F.lit('{"value":'), col, F.lit(',"end":"end"}')), "value string, end string", STRICT_JSON)
    wrapped = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(wrapped) == 1) & (followed["end"] == "end"), F.lit(False))
