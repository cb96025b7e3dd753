"""Strict parsing of a single JSON object whose values may have any type.

With string fields, ``from_json`` cannot distinguish ``"0"`` from ``0``, and it ignores trailing
content after the first value. Prefixing every string before parsing solves both problems. A value
is a string if and only if it has the prefix. An unprefixed sentinel, which no input can therefore
contain, is appended and parses as the second element only if the input held a single value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spudcast.functions.text import PADDING, to_number

_STRING_PREFIX = "s"
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_NUMBER = rf"\A{_STRING_PREFIX}?{PADDING}(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?){PADDING}\z"
_FALSY = (
    rf"\A(?:false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?|{_STRING_PREFIX}|\[\s*\]|\{{\s*\}})\z"
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse(text: Column, keys: Iterable[str]) -> Column:
    """Parse JSON for ``is_object`` and ``get_*_field``. Duplicate keys take their last value."""
    prefixed = F.regexp_replace(text, _STRING, f'"{_STRING_PREFIX}$1')
    wrapped = F.concat(F.lit('{"values":['), prefixed, F.lit(',{"end":0}]}'))
    fields_ddl = "".join(f"`{_STRING_PREFIX}{key}` string, " for key in keys)
    return F.from_json(
        wrapped,
        f"values array<struct<{fields_ddl}end int>>, corrupt string",
        _STRICT_OPTIONS,
    )


def is_object(parsed: Column) -> Column:
    """Return whether the input was exactly one JSON object. Never null."""
    value, sentinel = (F.get(parsed["values"], index) for index in (0, 1))
    return parsed["corrupt"].isNull() & value.isNotNull() & sentinel["end"].isNotNull()


def get_flag_field(parsed: Column, key: str) -> Column:
    """Return whether the field is present and not false, null, zero or empty. Never null."""
    return F.coalesce(~_get_field(parsed, key).rlike(_FALSY), F.lit(False))


def get_string_field(parsed: Column, key: str) -> Column:
    """Return the field's value if it is a JSON string, else null."""
    value = _get_field(parsed, key)
    return F.when(value.startswith(_STRING_PREFIX), F.substr(value, F.lit(2)))


def get_number_field(parsed: Column, key: str) -> Column:
    """Return the field as a double if it is a finite JSON number, quoted or not, else null."""
    return to_number(_get_field(parsed, key), _NUMBER)


def _get_field(parsed: Column, key: str) -> Column:
    return F.get(parsed["values"], 0)[_STRING_PREFIX + key]
