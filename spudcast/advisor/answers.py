"""Render plain-language answers from templates using Spark expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from spudcast.advisor import routing
from spudcast.advisor.forecasts import leading_features
from spudcast.columns import COMPLETION, EARLY_OIL
from spudcast.config import Benchmarks
from spudcast.evaluation.metrics import PREDICTED
from spudcast.functions.numeric import any_of
from spudcast.functions.text import lookup_value

_EXAMPLE_PROMPT = (
    "Tell me a well's lateral length, proppant and reservoir, for example: "
    '"9,800 ft lateral, 9 million lbs of proppant, in the <reservoir>". '
    "Oil from its first three months makes the forecast much more precise."
)
_FIXED_ANSWERS = {
    routing.GREETING: f"Hello! I forecast a well's first-year oil. {_EXAMPLE_PROMPT}",
    routing.CLARIFY: f"I could not find a well to forecast in that message. {_EXAMPLE_PROMPT}",
    routing.ERROR: "Your message could not be read in time. Please send it again.",
}
_NO_MODEL_ANSWER = (
    "Your request is complete, but no trained model is available to forecast it."
)

_BAND_PHRASES = {
    "below_p25": "in the weakest quarter of wells",
    "p25_p50": "below the median well, but not in the weakest quarter",
    "p50_p75": "at or above the median well",
    "p75_p90": "in the best quarter of wells",
    "top_10": "in the best tenth of wells",
}
_FEATURE_PHRASES = {
    "total_proppant": "proppant",
    "total_fluid": "frac fluid",
    "perforated_interval": "perforated interval",
    "lateral_length": "lateral length",
    "oil_month_1": "oil in month 1",
    "oil_month_2": "oil in month 2",
    "oil_month_3": "oil in month 3",
    "cum_oil_3mo": "oil over the first three months",
    "cum_oil_6mo": "oil over the first six months",
    "peak_monthly_oil": "the best month's oil",
    "decline_rate_m1_to_m6": "the early decline rate",
    "avg_gor_12mo": "the gas-oil ratio",
    "oil_per_perf_ft_m1": "first-month oil per perforated foot",
    "vintage_year": "the year of first production",
    "reservoir": "reservoir",
    "landing_zone": "landing zone",
    "production_type": "production type",
    "well_status": "well status",
}
_VALUE_FORMATS = {
    "lateral_length": "%,.0f ft",
    "perforated_interval": "%,.0f ft",
    "total_proppant": "%,.0f lbs",
    "total_fluid": "%,.0f bbl",
    "reservoir": "%s",
    "landing_zone": "%s",
    **dict.fromkeys(EARLY_OIL, "%,.0f bbl"),
}
_DERIVED_FORMATS = {
    **dict.fromkeys(("cum_oil_3mo", "cum_oil_6mo", "peak_monthly_oil"), "%,.0f bbl"),
    "decline_rate_m1_to_m6": "%.3f",
    "oil_per_perf_ft_m1": "%.3f bbl",
}


def answer(importances: Mapping[str, float], benchmarks: Benchmarks) -> Column:
    """Build the answer from a request's route, forecast and estimates; null if it was skipped."""
    route = F.col("route")
    question = F.format_string(
        "To forecast this well I still need: %s.", "missing_fields"
    )
    return (
        F.when(
            F.col(PREDICTED).isNotNull(),
            format_forecast_answer(importances, benchmarks),
        )
        .when(route == routing.PREDICT, _NO_MODEL_ANSWER)
        .when(
            route == routing.ASK_MISSING,
            F.concat(question, F.lit(" Could you add that?")),
        )
        .otherwise(lookup_value(route, _FIXED_ANSWERS))
    )


def format_forecast_answer(
    importances: Mapping[str, float], benchmarks: Benchmarks
) -> Column:
    """Format the forecast, field benchmarks, inputs, derived values, top features and caveats."""
    predicted_bbl = F.col(PREDICTED)
    headline = F.format_string(
        "I forecast about %,.0f bbl (%.1fK bbl) of oil in the first year, which would rank %s.",
        predicted_bbl,
        predicted_bbl / 1000,
        lookup_value(F.col("benchmark_band"), _BAND_PHRASES),
    )
    benchmark_text = (
        f"For comparison, the median well makes {benchmarks.p50:,.0f} bbl, half of all wells make "
        f"{benchmarks.p25:,.0f} to {benchmarks.p75:,.0f} bbl, "
        f"and one in ten exceeds {benchmarks.p90:,.0f} bbl. The field's mean is "
        f"{benchmarks.mean:,.0f} bbl and its maximum {benchmarks.maximum:,.0f} bbl."
    )
    top_features_text = "; ".join(
        f"{_FEATURE_PHRASES.get(name, name)} (importance {importance:.3f})"
        for name, importance in leading_features(importances).items()
    )
    return F.concat_ws(
        "\n",
        headline,
        F.lit(benchmark_text),
        _format_feature_sentence("You told me", _VALUE_FORMATS),
        _format_feature_sentence("From that I derived", _DERIVED_FORMATS),
        F.lit(f"The model leans most on: {top_features_text}."),
        _format_caveats(),
    )


def _format_feature_sentence(prefix: str, formats: Mapping[str, str]) -> Column:
    """Format the non-null features as a sentence, or return null if all are null."""
    phrases = [
        F.when(
            F.col(name).isNotNull(),
            F.format_string(f"{_FEATURE_PHRASES[name]} {fmt}", name),
        )
        for name, fmt in formats.items()
    ]
    sentence = F.format_string(f"{prefix}: %s.", F.concat_ws("; ", *phrases))
    return F.when(any_of(F.isnotnull(name) for name in formats), sentence)


def _format_caveats() -> Column:
    history_caveat = F.when(
        F.col(EARLY_OIL[0]) > 0, "Months 4 to 6 were estimated from a typical decline."
    ).otherwise(
        "Without oil from the first month this rests on the design, and is a rough guide."
    )
    has_gaps = (F.col(EARLY_OIL[0]) > 0) & any_of(
        F.isnull(name) for name in EARLY_OIL[1:]
    )
    has_invalid_value = (F.least(*COMPLETION) <= 0) | (F.least(*EARLY_OIL) < 0)
    return F.concat_ws(
        " ",
        history_caveat,
        F.when(
            has_gaps,
            "A month that you left out adds no oil to the totals, which lowers them.",
        ),
        F.when(
            has_invalid_value,
            "One of your figures is zero or negative; please check it.",
        ),
        F.lit("This is a statistical estimate, and the real well may differ."),
    )
