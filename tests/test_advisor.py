"""Advisor tests. All messages and replies in this file are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spudcast.advisor import estimates, extraction, history, replies, routing
from spudcast.advisor.forecasts import with_forecast
from spudcast.advisor.glossary import DEFAULT_GLOSSARY
from spudcast.columns import EARLY_OIL
from spudcast.config import Config
from spudcast.evaluation.forecaster import Forecaster
from spudcast.plans.advise import advise
from spudcast.queries import advisor
from spudcast.queries.inputs import raw_wells, scoring_config
from spudcast.sources.tables import create_small_dataframe, table_path
from tests.oilfield import assign_row_ids, make_request
from tests.support import get_data_folder, create_dataframe, write_data_folder

COMPLETE_REPLY = (
    '{"DI Lateral Length": 9500, "Total Proppant": 8e6, "Reservoir": "alder"}'
)

MESSAGES = {
    "A 10,500 ft lateral in the Lower Alder with 12 million lbs of proppant and 50k BBL of fluid": {
        "lateral_length": 10_500,
        "reservoir": "LOWER ALDER",
        "total_proppant": 12e6,
        "total_fluid": 50_000,
    },
    "7.3MM lbs of sand, in the Birch A, B, landed in upper bench 2, 9250 ft perforated.": {
        "total_proppant": 7.3e6,
        "reservoir": "BIRCH A, B",
        "landing_zone": "UPPER BENCH 2",
        "perforated_interval": 9250,
    },
    "First month production was 8,500 BBL, second month 6,200, and 5.1k barrels in month 3": {
        "oil_month_1": 8500,
        "oil_month_2": 6200,
        "oil_month_3": 5100,
    },
    "Lateral length: 3048 m; proppant = 4,000 tons; fluid 4.2 million gallons; reservoir: ørne": {
        "lateral_length": 10_000,
        "total_proppant": 8e6,
        "total_fluid": 100_000,
        "reservoir": "ØRNE",
    },
    "a 2-mile lateral, 12M lbs proppant, 50 Mbbl fluid, lower alder": {
        "lateral_length": 10_560,
        "total_proppant": 12e6,
        "total_fluid": 50_000,
        "reservoir": "LOWER ALDER",
    },
    "notes " * 3000 + "month 1 made 0 bbl": {"oil_month_1": 0},
    "Either a 5,000 ft lateral or a 10,000 ft lateral": {},
    "8-10 MM lbs of sand, or proppant at 900 lbs/ft; month 12 made 40 bbl; lateral 5 lbs": {},
    "A -9500 ft lateral with -5 MM lbs of sand": {
        "lateral_length": -9500,
        "total_proppant": -5e6,
    },
    "8 to 10 million lbs of proppant, lateral between 9,000 and 9,500 ft, fluid 1k or 2k bbl": {},
    "9 500 ft lateral; month 3 5\xa0160 bbl": {
        "lateral_length": 9500,
        "oil_month_3": 5160,
    },
    **dict.fromkeys(
        [
            "lateral 9500 proppant 8000000 fluid 200000",
            "9500 lateral 8000000 sand 200000 fluid",
        ],
        {"lateral_length": 9500, "total_proppant": 8e6, "total_fluid": 2e5},
    ),
    "permit 8800 lateral: 9500 ft - 8MM lbs sand": {
        "lateral_length": 9500,
        "total_proppant": 8e6,
    },
    "What is the price of oil in the United States?": {},
    "The bank wants collateral 11,500": {},
    **dict.fromkeys(
        ["9500 ft lateral in the middle alder", "9500 ft lateral, Middle Alder"],
        {"lateral_length": 9500, "reservoir": "MIDDLE ALDER"},
    ),
    "Cedar Sand 9000 ft lateral, landed in lower alder": {
        "lateral_length": 9000,
        "reservoir": "CEDAR SAND",
        "landing_zone": "LOWER ALDER",
    },
}


def create_requests_df(spark, rows):
    return create_dataframe(
        spark, "advisor_requests", assign_row_ids(rows, "request_id")
    )


def test_extracts_parameters_and_converts_to_model_units(spark):
    requests_df = create_requests_df(
        spark, [make_request(message=message) for message in MESSAGES]
    )
    reservoirs = ["Alder", "Lower Alder", "Middle Alder", "Cedar Sand"]
    glossary = DEFAULT_GLOSSARY.with_reservoirs(reservoirs)
    extracted_df = extraction.extract_parameters(
        requests_df.union(requests_df), glossary
    )
    parameters = [
        {name: row[name] for name in replies.PARAMETERS if row[name] is not None}
        for row in sorted(extracted_df.collect())
    ]
    assert dict(zip(MESSAGES, parameters, strict=True)) == MESSAGES


def test_terms_table_extends_glossary(spark, tmp_path):
    terms = [
        ("horizontal section", "name", "lateral_length", "ft", 1.0),
        ("depth", "name", "none", "ft", 1.0),
        ("ft", "unit", "lateral_length", "ft", 1.0),
        ("short tons", "unit", "total_proppant", "lbs", 2000.0),
        ("alder bench 2", "label", "landing_zone", "none", 1.0),
    ]
    columns = ["term", "term_kind", "parameter_name", "base_unit", "factor"]
    message = "Depth 8000 ft\tALDER  BENCH 2 300 short tons 9 050-ft horizontal section"
    tables = {
        "message_terms": [dict(zip(columns, term)) for term in terms],
        "advisor_messages": [{"request_id": 1, "user_message": message}],
    }
    [row] = advisor.read_free_messages(
        spark, write_data_folder(tmp_path, tables)
    ).collect()
    assert list(filter(None, row)) == [1, "features", 600_000, 9050, "ALDER BENCH 2"]


def test_classifies_messages_without_well_parameters(spark):
    kinds = {
        "Good morning!": "greeting",
        "History of oil?": "off_topic",
        " Quit ": "skipped",
    }
    extracted_df = extraction.extract_parameters(
        create_requests_df(spark, [make_request(None, m) for m in kinds])
    )
    assert [row.message_kind for row in sorted(extracted_df.collect())] == list(
        kinds.values()
    )


def test_extraction_matches_logged_replies(spark):
    audit = advisor.audit_parser_replies(spark, get_data_folder("sf0.01")).collect()
    assert len(audit) == len(replies.PARAMETERS)
    for row in audit:
        assert row.agreed > 0.95 * (row.agreed + row.differed + row.only_in_reply), row


def test_only_unparseable_replies_fall_back_to_message(spark):
    message = "9,000 ft lateral in the Alder, 5MM lbs of sand"
    rows = [
        make_request(reply, message)
        for reply in (None, "{cut", COMPLETE_REPLY, '{"off_topic": true}')
    ]
    requests_df = create_requests_df(
        spark,
        [*rows, make_request(None, "hello"), make_request("?", "9,000 ft lateral")],
    )
    routed_df = routing.route_requests(
        extraction.with_fallback_replies(requests_df), "lateral_length"
    )
    assert [(row.route, row.lateral_length) for row in sorted(routed_df.collect())] == [
        ("predict", 9000),
        ("predict", 9000),
        ("predict", 9500),
        ("clarify", None),
        ("greeting", None),
        ("ask_missing", 9000),
    ]


def test_estimates_match_hand_computed_values(spark):
    schema = ", ".join(f"{name} double" for name in (*EARLY_OIL, "perforated_interval"))
    rows = [
        (1000.0, 1200.0, 800.0, 500.0),
        (1000.0, None, None, 0.0),
        (0.0, 900.0, 900.0, 500.0),
    ]
    result_df = estimates.with_estimates(
        create_small_dataframe(spark, rows, schema)
    ).select(*estimates.ESTIMATED_FEATURES)
    oil_months_4_to_6 = 680 + 578 + 491.3
    assert [tuple(row) for row in result_df.collect()] == [
        pytest.approx(
            (3000, 3000 + oil_months_4_to_6, 1200, 1 - oil_months_4_to_6 / 3000, 2)
        ),
        (1000, 1000, 1000, 1, None),
        (None,) * 5,
    ]


def test_each_route_returns_expected_answer(spark, odd_folder):
    answers = advisor.write_forecast_explanations(spark, odd_folder).collect()
    expected = {
        "greeting": "Hello",
        "clarify": "could not find a well",
        "error": "send it again",
        "ask_missing": "I still need",
        "predict": "the median well makes 83,000 bbl",
    }
    assert {row.route for row in answers} == set(expected)
    for row in answers:
        assert expected[row.route] in row.answer and "null" not in row.answer
        if row.route == "predict":
            assert f"about {row.predicted_bbl:,.0f} bbl" in row.answer


def test_brief_includes_forecast_derived_features_and_importances(spark, odd_folder):
    forecasts = (
        advisor.advisor_forecasts(spark, odd_folder).dropna(subset="run_id").collect()
    )
    features_df = advisor.derive_request_features(spark, odd_folder)
    features_by_request = {row[0]: row[1:] for row in features_df.collect()}
    briefs = advisor.explanation_briefs(spark, odd_folder).collect()
    for row, forecast in zip(sorted(briefs), sorted(forecasts), strict=True):
        assert (row.request_id, row.predicted_bbl) == (
            forecast.request_id,
            forecast.predicted_bbl,
        )
        assert (
            tuple(row[name] for name in estimates.ESTIMATED_FEATURES)
            == features_by_request[row.request_id]
        )
        assert (
            ",".join(row[f"top_feature_{rank}"] for rank in "123")
            == forecast.top_features
        )
        assert all(
            f"{row[f'top_importance_{rank}']:.3f}" in row.brief for rank in "123"
        )
        assert ("derived" in row.brief) == (row.cum_oil_3mo is not None)
        assert (
            "100,200" in row.brief
            and "534,000" in row.brief
            and "null" not in row.brief
        )


def test_backtest_matches_forecasts_for_equivalent_requests(spark, odd_folder):
    wells_df = raw_wells(spark, odd_folder).where("cum_oil_12mo > 0")
    wells_df = wells_df.dropna(subset=list(routing.REQUIRED_PARAMETERS))
    config = scoring_config(spark, odd_folder)
    requests_df = wells_df.select(
        *replies.PARAMETERS, "cum_oil_12mo", F.lit("predict").alias("route")
    )
    requests_df = requests_df.withColumn("oil_month_3", F.lit(None).cast("double"))
    forecasts_pdf = with_forecast(
        requests_df, Forecaster.chosen(spark, config), config.benchmarks
    ).toPandas()
    errors = forecasts_pdf.predicted_bbl - forecasts_pdf.cum_oil_12mo

    metrics = {
        row[:2]: row
        for row in advisor.advisor_accuracy_backtest(spark, odd_folder).collect()
    }
    assert len(metrics) == 8 and {row.wells for row in metrics.values()} == {
        len(forecasts_pdf)
    }
    zero_imputed = metrics[2, "zero"]
    median_imputed = metrics[2, "median"]
    assert (zero_imputed.mae, zero_imputed.mean_error) == pytest.approx(
        (errors.abs().mean(), errors.mean())
    )
    assert median_imputed.mae != zero_imputed.mae


def test_fallback_recognizes_model_reservoirs_and_saves_unparsed_replies(
    spark, tmp_path
):
    folder = get_data_folder("sf0.001")
    config = replace(scoring_config(spark, folder), read_messages=True)
    classes_df = Forecaster.chosen(spark, config).transformers.encoder.classes
    reservoir = (
        classes_df.where("feature_name = 'reservoir' AND class_code = 0")
        .first()
        .class_label
    )
    message = f"9,000 ft lateral, 5MM lbs of sand, {reservoir.lower()}"
    rows = assign_row_ids(
        [make_request(reply, message) for reply in ("{cut", None, COMPLETE_REPLY)],
        "request_id",
    )
    source = table_path(
        write_data_folder(tmp_path, {"advisor_requests": rows}), "advisor_requests"
    )
    answers = sorted(advise(spark, config, source, str(tmp_path / "out")).collect())

    expected = [("message", reservoir), ("message", reservoir), ("reply", "ALDER")]
    assert [(row.parameter_source, row.reservoir) for row in answers] == expected
    assert all(row.predicted_bbl > 0 for row in answers)
    assert spark.read.parquet(str(tmp_path / "out" / "unparsed_replies")).collect() == [
        (1, "{cut")
    ]


def test_reads_historical_events_only_for_late_arriving_reset(spark):
    def create_events_df(*messages: tuple):
        rows = [
            {**make_request("{}", text, minute=n), "request_id": n}
            for n, text in messages
        ]
        return history.extract_session_events(
            create_dataframe(spark, "advisor_requests", rows)
        )

    def update_and_summarize(batch_df, load_all_events) -> list:
        return history.summary(
            history.update_session_histories(histories, batch_df, load_all_events)
        ).collect()

    old_df = create_events_df((1, "a"), (2, "reset"), (3, "b"), (5, "c"))
    late_df = create_events_df((4, "quit"), (6, "d"))
    histories = history.build_session_histories(old_df)
    assert update_and_summarize(create_events_df((0, "e"), (6, "d")), pytest.fail) == [
        (1, 1, 3, 3, 6)
    ]
    assert update_and_summarize(create_events_df((7, "reset")), pytest.fail) == [
        (1, 2, 0, 0, None)
    ]
    assert update_and_summarize(late_df, lambda: old_df.union(late_df)) == [
        (1, 2, 2, 2, 6)
    ]


def test_routes_requests_and_saves_unparsed_replies_without_model(
    spark, tmp_path, caplog
):
    rows = assign_row_ids(
        [make_request(COMPLETE_REPLY), make_request("I am not sure.")], "request_id"
    )
    source = table_path(
        write_data_folder(tmp_path, {"advisor_requests": rows * 2}), "advisor_requests"
    )
    config = Config("unused", "unused", str(tmp_path / "no_runs"))
    complete, unparsed = sorted(
        advise(spark, config, source, str(tmp_path / "out")).collect()
    )

    assert (complete.route, complete.predicted_bbl, unparsed.route) == (
        "predict",
        None,
        "clarify",
    )
    assert "no trained model" in complete.answer
    unparsed_replies = spark.read.parquet(
        str(tmp_path / "out" / "unparsed_replies")
    ).collect()
    assert (
        unparsed_replies == [(2, "I am not sure.")]
        and "1 replies were not JSON" in caplog.text
    )
