"""Strict JSON column expressions.

Spark's JSON reader is lenient: it accepts single quotes, ``NaN`` and text
after the first value. These helpers parse a text column so that only one
complete, standard JSON value passes. The text is put into an array before an
end mark. A second value, or text after the first, then breaks the array, adds
an element, or closes the array before the mark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options that make from_json follow the JSON standard.
STRICT = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}


END_KEY = "@end@"


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{END_KEY}":0}}]'))


def strict_array(text: Column, schema: str) -> Column:
    """``text`` and the end mark as an array of type ``schema`` (a map, a struct or
    ``string``), or NULL unless ``text`` is exactly one JSON value."""
    if schema.startswith("struct<"):
        schema = f"{schema[:-1]}, `{END_KEY}`:int>"
    parsed = F.from_json(_wrapped(text), f"array<{schema}>", STRICT)
    last = F.get(parsed, 1)
    marked = F.contains(last, F.lit(END_KEY)) if schema == "string" else last[END_KEY].isNotNull()
    return F.when((F.size(parsed) == 2) & marked, parsed)


def strict_parse(text: Column, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON value of type ``schema``.

    Returns NULL when the text is not one complete JSON value or does not fit
    the schema. A value that fits a map or array schema keeps its element order
    and repeated keys."""
    return F.get(strict_array(text, schema), 0)


def is_one_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON value of any kind."""
    return strict_array(text, "string").isNotNull()


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON object."""
    return F.coalesce(strict_parse(text, "map<string,string>").isNotNull(), F.lit(False))


def is_text_member(text: Column, name: str, value: Column) -> Column:
    """Whether member ``name`` of the JSON object ``text`` is a JSON string, given
    the ``value`` that ``from_json`` read for it.

    ``from_json`` turns other values into text too. Only text that could be such
    a value (a number, true, false, an object or an array) needs a second look."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant"))
    doubtful = value.rlike(r"\A(?:-?[0-9]|true\z|false\z|\{|\[)")
    return F.when(doubtful, F.coalesce(kind == "STRING", F.lit(False))).otherwise(value.isNotNull())
