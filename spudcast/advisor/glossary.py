"""Lowercase vocabulary of words, phrases and symbols used to parse user messages."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from spudcast.columns import GEOLOGY
from spudcast.features.encoder import Encoder
from spudcast.functions.text import UNKNOWN

# Cap the number of terms, since each one becomes part of a regex.
MAX_TERMS = 10_000


class TermDefinition(NamedTuple):
    """The base unit, target parameter and conversion factor for a name or unit term."""

    base_unit: str
    parameter: str | None = None
    factor: float = 1.0


@dataclass(frozen=True)
class Glossary:
    """Parameter names, units, scales, geology labels, connecting words and greetings."""

    names: Mapping[str, TermDefinition]
    units: Mapping[str, TermDefinition]
    scales: Mapping[str, float]
    labels: Mapping[str, str]
    range_joiners: Sequence[str]
    fillers: Sequence[str]
    greetings: Sequence[str]

    def with_classes(self, encoder: Encoder) -> "Glossary":
        """Return a copy extended with the encoder's reservoir and landing zone labels."""
        classes = encoder.classes.select("class_label", "feature_name")
        rows = _collect_terms(classes.filter(classes.feature_name.isin(*GEOLOGY)))
        labels = {
            label.lower(): feature
            for label, feature in rows
            if label not in ("", UNKNOWN)
        }
        return replace(self, labels={**labels, **self.labels})

    def with_reservoirs(self, reservoirs: Iterable[str]) -> "Glossary":
        """Return a copy extended with the given reservoir labels."""
        return replace(
            self, labels={**self.labels, **{r.lower(): "reservoir" for r in reservoirs}}
        )

    def with_terms(self, terms: DataFrame) -> "Glossary":
        """Return a copy merged with a ``message_terms`` table, whose entries take precedence."""
        rows = _collect_terms(terms)

        def get_terms(kind: str) -> dict[str, TermDefinition]:
            return {
                row.term: TermDefinition(row.base_unit, row.parameter_name, row.factor)
                for row in rows
                if row.term_kind == kind
            }

        return Glossary(
            {**self.names, **get_terms("name")},
            {**self.units, **get_terms("unit")},
            {
                **self.scales,
                **{term: entry.factor for term, entry in get_terms("scale").items()},
            },
            {
                **self.labels,
                **{term: entry.parameter for term, entry in get_terms("label").items()},
            },
            (*self.range_joiners, *get_terms("range")),
            (*self.fillers, *get_terms("filler")),
            (*self.greetings, *get_terms("greeting")),
        )


def _collect_terms(terms: DataFrame) -> list:
    rows = terms.take(MAX_TERMS + 1)
    if len(rows) > MAX_TERMS:
        raise ValueError(f"Messages can be searched for at most {MAX_TERMS} terms")
    return sorted(rows)


def _define_terms(terms: str, *definition_args) -> dict[str, TermDefinition]:
    return dict.fromkeys(terms.split(", "), TermDefinition(*definition_args))


_POUNDS_PER_KILOGRAM = 1 / 0.45359237

# Common English oilfield terms. "M" is ambiguous: metres in "3000 m", million in "12M lbs" and
# thousand in "50 Mbbl".
DEFAULT_GLOSSARY = Glossary(
    names={
        **_define_terms("proppant, sand", "lbs", "total_proppant"),
        **_define_terms("fluid, fluid volume, slickwater", "bbl", "total_fluid"),
        **_define_terms("perforated, perforated interval", "ft", "perforated_interval"),
        **_define_terms(
            "perforations, perf, perfs, perf interval", "ft", "perforated_interval"
        ),
        **_define_terms("lateral, lateral length", "ft", "lateral_length"),
        **_define_terms(
            "month 1, month one, first month, first-month, 1st month",
            "bbl",
            "oil_month_1",
        ),
        **_define_terms(
            "month 2, month two, second month, second-month, 2nd month",
            "bbl",
            "oil_month_2",
        ),
        **_define_terms(
            "month 3, month three, third month, third-month, 3rd month",
            "bbl",
            "oil_month_3",
        ),
    },
    units={
        **_define_terms("ft, foot, feet, '", "ft"),
        **_define_terms("m, meter, meters, metre, metres", "ft", None, 1 / 0.3048),
        **_define_terms("mile, miles", "ft", None, 5280.0),
        **_define_terms("lb, lbs, pound, pounds", "lbs"),
        **_define_terms("m lb, m lbs, m pounds", "lbs", None, 1e6),
        **_define_terms("ton, tons", "lbs", None, 2000.0),
        **_define_terms("kg", "lbs", None, _POUNDS_PER_KILOGRAM),
        **_define_terms("tonne, tonnes", "lbs", None, 1000 * _POUNDS_PER_KILOGRAM),
        **_define_terms("bbl, bbls, barrel, barrels, bo", "bbl"),
        **_define_terms("mbbl, m bbl, mbo", "bbl", None, 1e3),
        **_define_terms("gal, gallon, gallons", "bbl", None, 1 / 42),
        **_define_terms("m3", "bbl", None, 6.28981077),
        **_define_terms("bopd, mcf, day, days, stage, stages, %", "other"),
    },
    scales={"k": 1e3, "thousand": 1e3, "mm": 1e6, "million": 1e6},
    labels={},
    range_joiners=("-", "–", "to", "or"),
    fillers=": = ~ about around at frac gross in is long made of oil produced production roughly"
    " the total was".split(),
    greetings="hi, hello, hey, hola, thanks, thank you, morning, afternoon, evening, good morning,"
    " good afternoon, good evening".split(", "),
)
