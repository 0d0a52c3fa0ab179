"""Carrying JSON numbers through Spark's JSON reader without losing a digit.

The reader keeps up to 38 digits, and turns longer numbers and long ones with
an exponent into doubles. Such numbers travel as marked strings instead, and
become plain numbers again in the text that is written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Private-use characters around a word, so that no real text looks like a mark.
MARK = "\uE000number\uE001"

_WIDE = r"-?[0-9.]{39,}+(?:[eE][-+]?[0-9]++)?|-?[0-9.]{16,}+[eE][-+]?[0-9]++"
# From the end of the last match, skip whole strings and short numbers up to a wide number.
_UP_TO_WIDE = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!' + _WIDE + r")-?[0-9][0-9.eE+-]*+)*+)(" + _WIDE + ")"
)


def mark_wide_numbers(json: Column) -> Column:
    """``json`` (well-formed) with numbers that a double would shorten as marked strings."""
    return F.when(
        json.rlike("[0-9.]{39}|[0-9.]{16}[eE]"), F.regexp_replace(json, _UP_TO_WIDE, '$1"' + MARK + '$2"')
    ).otherwise(json)


def restore_numbers(json: Column) -> Column:
    """JSON text with marked strings as the numbers they were."""
    return F.when(json.contains(MARK), F.regexp_replace(json, f'"{MARK}([^"]*)"', "$1")).otherwise(json)


def number_text(text: Column) -> Column:
    """A single text value without its mark."""
    return F.replace(text, F.lit(MARK), F.lit(""))
