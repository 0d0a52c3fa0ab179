"""Reading a text only when it is one well-formed JSON value and nothing else.

Spark's JSON reader stops at the end of the first value, so it accepts
``{...} more text``. By default it also accepts single quotes and ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Reader options that turn loose syntax off.
STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# A key that no real text has.
END = "\uE000end\uE001"


def is_one_json_value(text: Column) -> Column:
    """True when nothing but white space surrounds a single JSON value; false for null.

    As the first field of an object that ends with a field of our own, such a text
    gives exactly these two keys. Whatever follows the value breaks the object, adds
    a key or closes the object early, before our last one.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(f',"{END}":0}}'))
    keys = F.json_object_keys(wrapped)
    return F.coalesce((keys == F.array(F.lit("value"), F.lit(END))) & ~text.contains(END), F.lit(False))
