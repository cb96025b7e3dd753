"""Test data generators. All wells, companies, messages and replies are synthetic."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from spudcast.columns import (
    CATEGORICAL_FEATURES,
    COMPLETION,
    FEATURES,
    NUMERIC_FEATURES,
    VOLUMES,
)
from spudcast.sources.schemas import REPORT_COLUMNS, REPORT_TITLES

NAN, INF = math.nan, math.inf
HEADER = ",".join(REPORT_TITLES.values())

# One hour before the daylight saving transition (2:00 to 3:00) in the test time zone.
START = datetime(2025, 3, 9, 1)

_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\talder\u00a0",
    "alder",
    "UNKNOWN",
    'Ørne, "B"',
    "x" * 1200,
]
_EDGE_CASE_VALUES = {
    "api_uwi": [None, "", " W001"],
    "production_date": [None, date(2001, 1, 15), date(2025, 6, 1)],
    "producing_days": [None, 0, -3],
    "producing_month_number": [None, 0, -1, 1, 12, 2**31 - 1],
    "production_type": [None, "GAS", " oil\t", "\u2003o&g", "Oil & Gas"],
    **dict.fromkeys(
        (*VOLUMES, "oil_per_perf_ft", *COMPLETION), [None, NAN, INF, -INF, -5.0, 0.0]
    ),
    **dict.fromkeys(
        ("well_status", "reservoir", "landing_zone", "operator_name"),
        _EDGE_CASE_STRINGS,
    ),
}
_EDGE_CASE_REPLIES = [
    None,
    "",
    "Sorry, I cannot help.",
    '[{"greeting": true}]',
    "{'greeting': true}",
    '{"greeting": true} and more',
    '{"greeting": true, "off_topic": 1}',
    '```json\n{"greeting": "yes", "off_topic": []}\n```',
    '{"Total Proppant": 5e6',
    "{}",
    '{"Total Proppant": 1, "Total Proppant": null, "Reservoir": 7, "DI Lateral Length": "9,500"}',
    '{"Total Proppant": 0, "Reservoir": "", "DI Lateral Length": " -9500 ", "greeting": false}',
    '{"well": {"Total Proppant": 4e6}, "oil_month_1": 900, "oil_month_2": -4}',
    '{"Total Fluid": 1e999, "oil_month_1": [900], "oil_month_2": true}',
]


def report(well="W", month=1, oil=100.0, **overrides) -> dict:
    """Build a monthly production report with valid defaults and optional overrides."""
    return {
        "api_uwi": well,
        "production_date": date(2015, 1, 1),
        "monthly_oil": oil,
        "monthly_gas": 50.0,
        "monthly_water": 20.0,
        "monthly_boe": 110.0,
        "producing_days": 30,
        "producing_month_number": month,
        "oil_per_perf_ft": 0.5,
        "production_type": "OIL",
        "well_status": "ACTIVE",
        "reservoir": "ALDER",
        "landing_zone": "UPPER",
        "total_proppant": 8e6,
        "total_fluid": 5e4,
        "perforated_interval": 9500.0,
        "lateral_length": 9800.0,
        "operator_name": "ACME, LLC",
        "received_at": START,
        **overrides,
    }


def assign_row_ids(rows: list[dict], id_column: str = "record_id") -> list[dict]:
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, start=1)]


def make_well_history(well: str, num_months: int, rng: random.Random) -> list[dict]:
    """Generate declining monthly production that scales with proppant and lateral length."""
    proppant = rng.randrange(20, 150) * 1e5
    length = rng.randrange(45, 150) * 100.0
    rate = (proppant / 1500 + length / 4) * rng.lognormvariate(0, 0.15)
    year = rng.randrange(2003, 2023)
    decline = rng.uniform(0.08, 0.2)
    design = {
        "total_proppant": proppant,
        "total_fluid": rng.choice([None, proppant / 50]),
        "lateral_length": length,
        "perforated_interval": length - rng.randrange(900),
        "reservoir": rng.choice(["ALDER", "ALDER", "ALDER", "BIRCH"]),
        "landing_zone": rng.choice(["UPPER", None]),
        "operator_name": rng.choice(
            ["ACME, LLC", "ACME, LLC", f"SMALL {rng.randrange(9)}"]
        ),
    }
    return [
        report(
            well,
            month,
            float(round(rate / (1 + decline * month) * rng.lognormvariate(0, 0.08))),
            production_date=date(year + (month - 1) // 12, (month - 1) % 12 + 1, 1),
            monthly_gas=float(rng.randrange(9000)),
            **design,
        )
        for month in range(1, num_months + 1)
    ]


def make_clean_reports(num_wells: int) -> list[dict]:
    rng = random.Random(1)
    return assign_row_ids(
        [
            row
            for n in range(num_wells)
            for row in make_well_history(f"W{n:03}", 12, rng)
        ]
    )


def csv_line(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        [row[name] for name in REPORT_COLUMNS]
    )
    return buffer.getvalue()


def make_request(reply=None, message="a well", session=1, minute=0) -> dict:
    return {
        "session_id": session,
        "sent_at": START + timedelta(minutes=minute),
        "user_message": message,
        "parser_reply": reply,
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all tables with nulls, NaN, infinities, ties, duplicates and malformed strings."""
    rng = random.Random(7)
    run_ids = [f"{number:032x}" for number in range(24)]
    tables = {
        "monthly_production": _add_duplicates(
            assign_row_ids(_make_edge_case_reports(range(110), rng)), rng
        ),
        "production_files": _make_edge_case_csv_lines(rng),
        "well_headers": assign_row_ids(
            [_make_well_header(rng) for _ in range(160)], "header_id"
        ),
        "advisor_requests": _add_duplicates(
            assign_row_ids(_make_requests(rng), "request_id"), rng
        ),
        "training_runs": [_make_run(run_id, rng) for run_id in run_ids],
        "run_metrics": assign_row_ids(
            [_make_metric([*run_ids, "lost"], rng) for _ in range(120)], "entry_id"
        ),
        "run_predictions": _add_duplicates(
            assign_row_ids(_make_predictions(rng), "prediction_id"), rng
        ),
        "saved_models": [_make_model(run_id, rng) for run_id in run_ids],
        "saved_scaler": [
            {"feature_name": name, "feature_mean": 4000.0, "feature_scale": 3000.0}
            for name in NUMERIC_FEATURES
        ],
        "saved_encoders": [
            {"feature_name": name, "classes": classes}
            for name, classes in zip(
                CATEGORICAL_FEATURES,
                (
                    ["", "ALDER", "UNKNOWN"],
                    ["UNKNOWN", "UPPER"],
                    ["O&G", "OIL"],
                    ["ACTIVE"],
                ),
                strict=True,
            )
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 20)


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    column = rng.choice([column for column in _EDGE_CASE_VALUES if column in row])
    return {**row, column: rng.choice(_EDGE_CASE_VALUES[column])}


def _make_edge_case_reports(well_numbers: range, rng: random.Random) -> list[dict]:
    months_by_well = {
        f"W{number:03}": rng.choice([4, 12, 14, 14, 14, 40]) for number in well_numbers
    }
    rows = [
        row
        for well, months in months_by_well.items()
        for row in make_well_history(well, months, rng)
    ]
    rows = [_corrupt_row(row, rng) if rng.random() < 0.06 else row for row in rows]
    conflicting_reports = [
        {**_corrupt_row(row, rng), "monthly_oil": 77.0} for row in rows[::9]
    ]
    edge_cases = [
        *[report("DRY", month, 0.0) for month in range(1, 13)],
        *[report("GUSHER", month, 90_000.0) for month in range(1, 13)],
        *[
            report("GASSY", month, float(month**2), monthly_gas=1e9)
            for month in range(1, 13)
        ],
        *[report(well, month) for well in ("TIED1", "TIED2") for month in range(1, 13)],
        *[report("OLD", month) for month in range(13, 20)],
        report("GAPS", 12),
    ]
    rows += conflicting_reports + edge_cases
    return rng.sample(rows, len(rows))


def _make_edge_case_csv_lines(rng: random.Random) -> list[dict]:
    raw_numbers = [
        "N/A",
        "5d",
        "0x1F",
        "1,234",
        " +77 ",
        "340.",
        "1.2e1",
        "3.0",
        "2.5",
        "1e999",
        "9e9",
    ]
    raw_dates = [
        "2015-02-30",
        "2015-1-1",
        " 2015-01-01",
        "01/02/2015",
        "0000-01-01",
        "2016-02-29",
    ]
    rows = [
        *_make_edge_case_reports(range(95, 125), rng),
        *[
            report("TEXT", number, number, producing_days=number)
            for number in raw_numbers
        ],
        *[report("DATES", production_date=text) for text in raw_dates],
    ]
    valid_line = csv_line(report("QUOTES"))
    # Intentionally malformed: truncated lines, extra fields and stray quotes.
    malformed = [
        "",
        "note",
        valid_line[:-4],
        valid_line + ",",
        valid_line.replace("ALDER", 'AL"DER'),
        valid_line + "x",
    ]
    lines = [
        *map(csv_line, rows),
        *malformed,
        valid_line.replace("UPPER", '""'),
        "," * 17,
        HEADER,
        HEADER,
    ]
    rng.shuffle(lines)
    file_rows = [
        {
            "file_name": f"delivery_{index // 300}.csv",
            "delivered_at": START,
            "csv_line": line,
        }
        for index, line in enumerate(lines)
    ]
    return assign_row_ids(
        [*file_rows, {**file_rows[0], "file_name": "empty.csv", "csv_line": HEADER}],
        "line_id",
    )


def _make_well_header(rng: random.Random) -> dict:
    [row] = make_well_history(f"W{rng.randrange(130):03}", 1, rng)
    header = {
        name: row[name]
        for name in ("api_uwi", "reservoir", "landing_zone", *COMPLETION)
    }
    status = rng.choice(["ACTIVE", "PERMITTED", " permitted\u00a0", None])
    updated_at = START + timedelta(days=rng.randrange(2))
    return {
        **_corrupt_row(header, rng),
        "well_status": status,
        "updated_at": updated_at,
    }


def _make_requests(rng: random.Random) -> list[dict]:
    def make_parser_reply() -> str:
        values = {
            "DI Lateral Length": rng.randrange(4000, 15000),
            "Total Proppant": rng.randrange(2, 15) * 1e6,
            "Reservoir": rng.choice(["alder ", "BIRCH"]),
            "DI Landing Zone": "upper",
            "Gross Perforated Interval": rng.choice([0, 9000, "8000"]),
            **{f"oil_month_{month}": rng.choice([0, 900, 7000]) for month in (1, 2, 3)},
        }
        return json.dumps(
            {key: value for key, value in values.items() if rng.random() < 0.85}
        )

    replies = [*_EDGE_CASE_REPLIES * 3, *(make_parser_reply() for _ in range(90))]
    messages = [*["a well"] * 12, "", "\u00a0", " RESET\n", "q"]
    sessions = [*[1] * 30, *range(30)]
    minutes = range(0, 180, 30)
    return [
        make_request(reply, *map(rng.choice, (messages, sessions, minutes)))
        for reply in replies
    ]


def _make_run(run_id: str, rng: random.Random) -> dict:
    return {
        "run_id": run_id,
        "experiment_name": rng.choice(
            ["first_year_oil", "first_year_oil", "sweep", "Sweep"]
        ),
        "run_status": rng.choice([*["FINISHED"] * 6, "FAILED", "finished"]),
        "model_name": rng.choice([None, "some model"]),
        "algorithm_name": rng.choice([None, "forest", "boosting"]),
        "started_at": START + timedelta(minutes=45 * rng.randrange(4)),
        "run_tags": rng.choice(
            [
                None,
                [],
                [
                    {"tag_name": name, "tag_value": "old"}
                    for name in ("owner", "best_model")
                ],
            ]
        ),
    }


def _make_metric(run_ids: list[str], rng: random.Random) -> dict:
    return {
        "run_id": rng.choice(run_ids),
        "metric_name": rng.choice(
            ["test_r2", "test_r2", "test_mae", "train_time_sec", "other"]
        ),
        "metric_value": rng.choice([NAN, INF, -0.5, 0.7, 0.9, 0.9]),
        "logged_at": START + timedelta(seconds=rng.randrange(2)),
    }


def _make_predictions(rng: random.Random) -> list[dict]:
    def make_prediction(run_id: str, actual, predicted, split: str = "test") -> dict:
        return {
            "run_id": run_id,
            "data_split": split,
            "reservoir": rng.choice(_EDGE_CASE_STRINGS),
            "actual_log": actual,
            "predicted_log": predicted,
            "scored_at": START + timedelta(hours=rng.randrange(50)),
        }

    def make_noisy_prediction(run_id: str, noise: float) -> dict:
        actual = rng.uniform(9, 12)
        split = rng.choice(["train", "test"])
        return make_prediction(run_id, actual, actual + rng.gauss(0, noise), split)

    return [
        *[
            make_noisy_prediction(run_id, noise)
            for run_id, noise in [("good", 0.1), ("bad", 1.5)] * 75
        ],
        *[make_prediction("good", actual, 10.0) for actual in (None, NAN, INF, 0.0)],
        *[
            make_prediction("constant", 10.0, predicted)
            for predicted in (9.0, 10.0, NAN)
        ],
        *[make_prediction("perfect", 10.1, 10.1) for _ in range(3)],
        make_prediction("lone zero", 0.0, 1.0),
    ]


def _make_model(run_id: str, rng: random.Random) -> dict:
    def make_tree(num_splits: int) -> list[dict]:
        internal_nodes = [
            {
                "feature_name": rng.choice(FEATURES),
                "threshold": rng.choice([-1.0, 0.0, 1.0]),
                "left_node": 2 * index + 1,
                "right_node": 2 * index + 2,
            }
            for index in range(num_splits)
        ]
        return internal_nodes + [
            {"leaf_value": rng.uniform(-0.6, 0.6)} for _ in range(num_splits + 1)
        ]

    return {
        "run_id": run_id,
        "base_value": 11.3,
        "trees": [make_tree(num_splits) for num_splits in (0, 1, 6, 15, 15)],
        "importances": [
            {"feature_name": name, "importance": rng.choice([0.0, 0.1, 0.2])}
            for name in FEATURES
        ],
    }
