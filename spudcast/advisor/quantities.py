"""Extract quantities from messages and convert them to feet, pounds and barrels.

Each message is scanned once from left to right, so a number or name belongs to at most one match.
A quantity is extracted when it precedes or follows a parameter name and has a compatible unit or
none, or when its unit alone identifies the parameter. Ranges ("8 to 10") and rates ("900 lbs/ft")
yield no value.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spudcast.advisor.glossary import Glossary
from spudcast.functions.text import lookup_value

# Thousands separators may be commas or spaces. A dash is a minus sign unless it follows a word.
_NUMBER = (
    r"(?=[-−\d])(?<![\w.])(?<!\d,)[-−]?+"
    r"(?>\d{1,3}(?:,\d{3}(?!\d))+|\d{1,3}(?: \d{3}(?!,?\d))+|\d+)(?:\.\d++)?+(?!,\d)"
)
_WORD_CHARACTER = r"[\p{L}\d]"


def any_term(terms: Iterable[str]) -> str:
    """Build a regex matching the longest term that is not part of a longer word."""
    alternatives = [
        re.escape(term) + (f"(?!{_WORD_CHARACTER})" if term[-1].isalnum() else "")
        for term in sorted(set(terms), key=lambda term: (-len(term), term))
    ]
    if not alternatives:
        return "(?!)"
    return rf"(?:(?<!\p{{L}})|(?!\p{{L}}))(?>{'|'.join(alternatives)})"


def extract_quantities(message: Column, glossary: Glossary) -> Column:
    """Extract ``(parameter, value)`` structs from a lowercase, whitespace-normalised message."""
    name = any_term(glossary.names)
    label = any_term(glossary.labels)
    base_units = sorted({entry.base_unit for entry in glossary.names.values()})
    quantity = "|".join(
        _build_quantity_pattern(glossary, base_unit) for base_unit in base_units
    )
    # Consume non-quantity tokens too, so their substrings are not mistaken for numbers or names.
    pattern = (
        rf"(?<!{_WORD_CHARACTER})(?:{label}|({quantity})|{name}|month \d+|{_NUMBER})"
    )
    matches = F.array_remove(F.regexp_extract_all(message, F.lit(pattern), 1), "")
    parsed_matches = F.transform(matches, lambda text: _parse_quantity(text, glossary))
    return F.transform(
        parsed_matches, lambda parts: _resolve_parameter(parts, glossary)
    )


def _build_quantity_pattern(glossary: Glossary, base_unit: str) -> str:
    """Build a regex for one base unit's quantities and ranges, with a leading or trailing name."""
    valid_units = {
        term for term, entry in glossary.units.items() if entry.base_unit == base_unit
    }
    name = any_term(
        term for term, entry in glossary.names.items() if entry.base_unit == base_unit
    )
    unit, any_unit = (
        f"[ -]?{any_term(terms)}" for terms in (valid_units, glossary.units)
    )
    amount = f"{_NUMBER}(?: ?{any_term(glossary.scales)})?+"
    range_end = f"{amount}(?=(?:{unit})?+(?!{any_unit}))"
    amount_or_range = (
        f"(?>between {amount}(?:{unit})? and {range_end}"
        f"|{amount}(?:(?:{unit})? ?{any_term(glossary.range_joiners)} ?{range_end})?)"
    )
    boundary = rf"(?!{_WORD_CHARACTER}|{any_unit}| ?/| per\b)"
    fillers = f"(?: ?{any_term(set(glossary.fillers) - {'between'})})*+ ?"
    name_first = rf"{name}(?:-| - )?{fillers}{amount_or_range}(?:{unit})?+{boundary}"
    # Ignore a trailing name that introduces its own value, as in "lateral: 9500".
    trailing_name = rf"{fillers}{name}(?!(?: ?[:=]| is| was| made) ?[-−\d])"
    return f"{name_first}|{amount_or_range}(?:{unit}{boundary}(?:{trailing_name})?|{boundary}{trailing_name})"


def _parse_quantity(text: Column, glossary: Glossary) -> Column:
    """Split a match into name, number, scale and unit. For a range, only the name is populated."""
    name, scale, unit = map(any_term, (glossary.names, glossary.scales, glossary.units))
    pattern = rf"\A(?:\D*?({_NUMBER})(?: ?({scale}))?+(?:[ -]?({unit}))?+\D*+\z|.*)"
    quantity = F.regexp_replace(F.regexp_replace(text, name, "_"), pattern, "$1;$2;$3")
    return F.array_prepend(F.split(quantity, ";"), F.regexp_extract(text, name, 0))


def _resolve_parameter(parts: Column, glossary: Glossary) -> Column:
    name, number, scale, unit = (parts[i] for i in range(4))
    definitions = {**glossary.units, **glossary.names}
    parameters = {
        term: entry.parameter for term, entry in definitions.items() if entry.parameter
    }
    parameter = lookup_value(F.when(name != "", name).otherwise(unit), parameters)
    factor = lookup_value(
        unit, {term: entry.factor for term, entry in glossary.units.items()}, 1.0
    )
    value = F.translate(number, "−, ", "-").try_cast("double") * lookup_value(
        scale, glossary.scales, 1.0
    )
    finite_value = F.when(
        F.abs(value * factor) < float("inf"), F.round(value * factor, 2)
    )
    return F.struct(parameter.alias("parameter"), finite_value.alias("value"))
