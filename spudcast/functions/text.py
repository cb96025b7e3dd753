"""String cleaning, plus number and date parsing that returns null instead of raising."""

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

# All characters with the Unicode White_Space property, and a regex matching zero or more of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
PADDING = r"\p{IsWhite_Space}*+"

_DECIMAL = r"\A *+([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+) *+\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise(text: Column | str) -> Column:
    """Strip whitespace and convert to upper case so that variants of a category compare equal."""
    return F.upper(strip(text))


def or_unknown(text: Column | str) -> Column:
    """Replace nulls with UNKNOWN, leaving other values unchanged."""
    return F.coalesce(text, F.lit(UNKNOWN))


def category_label(text: Column | str) -> Column:
    """Return the normalised category label, or UNKNOWN for null."""
    return or_unknown(normalise(text))


def regex_alternation(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words, trying the longest first."""
    return "|".join(re.escape(word) for word in sorted(words, key=len, reverse=True))


def lookup_value(
    text: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up ``text`` in a small static mapping, falling back to ``default``."""
    map_col = F.create_map(
        *[F.lit(part) for entry in mapping.items() for part in entry]
    )
    return F.coalesce(map_col[text], F.lit(default)) if mapping else F.lit(default)


def to_number(text: Column, pattern: str = _DECIMAL) -> Column:
    """Parse the pattern's first capture group as a finite double, or return null.

    The default pattern requires the entire string to be a decimal number. A plain cast would also
    accept ``5d``, ``nan`` and ``0x1p3``.
    """
    number = F.regexp_extract(text, pattern, 1).try_cast("double")
    # Modulo maps infinities to NaN with one reference to the column, so the text is parsed once.
    return F.nanvl(number % math.inf, F.lit(None))


def to_whole_number(text: Column) -> Column:
    """Parse a decimal string as a 32-bit integer; null if invalid, fractional or out of range."""
    number = to_number(text)
    return F.when(number % 1 == 0, number.try_cast("int"))


def to_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, or return null if invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
