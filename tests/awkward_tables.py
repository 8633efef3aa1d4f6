"""A small, complete set of edge-case tables: hot keys, ties, boundary values and malformed text.

All data is synthetic, including the corrupted CSV lines and request bodies.
"""

import json
import random
from datetime import timedelta
from math import inf, nan
from pathlib import Path

from stayscope.schema import CUSTOMER_TYPES, METRICS, RECORD_COLUMNS
from tests import builders
from tests.builders import at, make_customer, record

EDGE_CASE_VALUES = [
    *({name: None} for name in RECORD_COLUMNS),
    *({"total_spend": value} for value in (nan, inf, -inf, -49.99, 0.0, -0.0, 1e6)),
    *({"gender": value} for value in ("", "male", "Male ", "女性", "\U0001d40c", "Ｍ")),
    {"subscription_type": "Standard, legacy"},
    {"contract_length": "Annual\xa0"},
    {"age": 17, "tenure": 73},
    {"age": 90, "payment_delay": -3},
    {"churn": 2},
    {"churn": -1},
]
EDGE_CASE_METRICS = [None, nan, inf, -inf, 0.0, 1.0, 1.0, 0.5, 0.75, 0.75]


def _make_customers(count: int, seed: int) -> list[dict]:
    rows = [
        {name: row[name] for name in RECORD_COLUMNS}
        for row in builders.make_random_customers(count, seed)
    ]
    rows += [make_customer(**overrides) for overrides in EDGE_CASE_VALUES[seed:]] * 2
    rows += [
        make_customer(),
        make_customer(churn=1),
        make_customer(customerid=None),
    ] * (count // 6)
    random.Random(seed).shuffle(rows)
    return builders.with_row_keys(rows)


def _make_csv_lines() -> list[dict]:
    def format_line(row: dict, columns, quote: str = "") -> str:
        fields = ["" if row.get(name) is None else str(row[name]) for name in columns]
        return ",".join(
            f'"{text}"' if quote or "," in text else text for text in fields
        )

    rows = _make_customers(60, seed=2)
    reordered_columns = ["note", *sorted(RECORD_COLUMNS)]
    numeric_strings = (
        "41.5",
        " 41",
        "+41",
        "4e1",
        "NaN",
        "٤١",
        "2147483648",
        "-0",
        "007",
        "9" * 20,
        "1.",
    )
    files = {
        ("a/plain.csv", "train"): [
            builders.CSV_HEADER,
            *(format_line(row, CUSTOMER_TYPES) for row in rows),
            *(
                format_line(make_customer(age=text), CUSTOMER_TYPES)
                for text in numeric_strings
            ),
            *(
                format_line(make_customer(total_spend=text), CUSTOMER_TYPES)
                for text in numeric_strings
            ),
            *("", " ", ",,,,,,,,,,,", "7,35,Male", builders.CSV_HEADER),
            format_line(make_customer(customerid="n/a", age=77), CUSTOMER_TYPES),
            format_line(make_customer(age=78), CUSTOMER_TYPES) + ",surplus",
        ],
        ("a/Plain.csv", "train"): [
            ",".join(reordered_columns),
            *(format_line(row, reordered_columns) for row in rows[:20]),
        ],
        ("b/ünï code=1.csv", "test"): [
            ",".join(f'"{name.upper()}"' for name in CUSTOMER_TYPES),
            *(format_line(row, CUSTOMER_TYPES, quote='"') for row in rows[10:50]),
        ],
        ("b/header_only.csv", "test"): [builders.CSV_HEADER],
        ("b/narrow.csv", "test"): ["age,note,note,big", "31,x,,3000000000", "32,y,,1"],
    }
    return [
        {
            "file_name": name,
            "line_no": 10 + 2 * index,
            "split": split,
            "line_text": text,
        }
        for (name, split), lines in files.items()
        for index, text in enumerate(lines)
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    edge_case_records = [
        *(None, 5, "text", [record()], {}, json.dumps(record())),
        *(
            record(age=value)
            for value in ("35", 35.0, 35.5, True, None, 17, 91, [35], 1e30)
        ),
        *(record(total_spend=value) for value in (0, -0.01, 1e9, "NaN")),
        record(gender_index=2),
        record(contract_length_index=-1, tenure=99),
        record(note={"inputs": []}, subscription_type_index=2.0),
    ]
    valid_body = json.dumps({"inputs": [record()]})
    bodies = [
        *(
            None,
            "",
            "null",
            "[]",
            "{}",
            "age=35",
            valid_body[:-1],
            valid_body + " x",
            valid_body + valid_body,
        ),
        *(
            f"[{valid_body}]",
            valid_body.replace('"', "'"),
            valid_body.replace("inputs", "Inputs"),
        ),
        *('{"inputs": null}', '{"inputs": []}', '{"inputs": "[1]"}'),
        json.dumps({"inputs": record()}),
        json.dumps({"id": 1, "inputs": [record()]}, indent=2) + "\n",
        json.dumps({"inputs": [record(), *edge_case_records]}),
        json.dumps(
            {"inputs": [record(support_calls=calls % 21) for calls in range(130)]}
        ),
        *(json.dumps({"inputs": [edge_case]}) for edge_case in edge_case_records),
    ]
    rows = [
        builders.make_request(
            request_id,
            body=body,
            received_at=at(days=rng.randint(0, 2), microseconds=-rng.randint(0, 1)),
            caller=rng.choice(["form", "Form", "unknown", None, ""]),
        )
        for request_id, body in enumerate(bodies)
    ]
    return rows + rows[15:20] * 4


def _make_predictions(rng: random.Random) -> list[dict]:
    edge_case_probabilities = [
        0.0,
        1.0,
        0.5,
        0.5,
        0.1,
        0.3,
        0.7,
        0.07,
        0.29,
        0.57,
        0.58,
        None,
        nan,
        -0.1,
        1.1,
        inf,
    ]
    delays = [0, 0, 0, -5, 48 * 3600, 48 * 3600 + 1, 9 * 86400]
    rows = []
    for prediction_id, attributes in enumerate(_make_customers(400, seed=3)):
        day = rng.choice([*range(12), *range(24, 45)])
        scored_at = at(
            days=day, hours=6 * rng.randint(0, 3), microseconds=-rng.randint(0, 1)
        )
        rows.append(
            attributes
            | {
                "prediction_id": prediction_id,
                "customerid": rng.choice(
                    [7, 7, None, *(rng.randint(10, 60) for _ in range(3))]
                ),
                "model_name": rng.choice(
                    ["XGBoost", "XGBoost", "AdaBoost", "adaboost"]
                ),
                "scored_at": scored_at,
                "logged_at": scored_at + timedelta(seconds=rng.choice(delays)),
                "probability": rng.choice(
                    [rng.random(), rng.choice(edge_case_probabilities)]
                ),
                "churn": rng.choice([attributes["churn"], attributes["churn"], None]),
            }
        )
    rows += [
        builders.prediction(-n, n / 8, model_name="OnlyStayers") for n in range(1, 5)
    ]
    rows += [builders.prediction(-9, model_name="OneChurner", churn=1, customerid=None)]
    return rows + rows[:3] * 60


def _make_outcomes(rng: random.Random) -> list[dict]:
    rows = [
        builders.outcome(
            outcome_id,
            at(days=rng.randint(0, 80)),
            rng.choice([0, 0, 1, 1, None, 3]),
            customerid=rng.choice([7, None, rng.randint(10, 70), rng.randint(10, 70)]),
        )
        for outcome_id in rng.sample(range(1000), 200)
    ]
    return rows + rows[:10] * 5


def _make_runs(rng: random.Random) -> list[dict]:
    experiments = ["nightly"] * 6 + [
        "Nightly",
        "007",
        "7",
        "",
        "a/b=c%",
        "実験",
        "x" * 300,
    ]
    param_sets = [
        [("b", "1"), ("a", "None")],
        [("a", "1.0")],
        [("a", "1"), ("a1", " =;")],
        [],
        None,
    ]
    rows = [
        builders.run(
            f"run{index:03d}",
            experiment=rng.choice(experiments),
            job_name=rng.choice(["big", "big", "", None, f"job{index % 5}"]),
            started_at=at(days=rng.randint(0, 3)),
            ended_at=rng.choice(
                [None, *(at(days=rng.randint(4, 70) // 3 * 3 + 2),) * 5]
            ),
            model_name=rng.choice(["AdaBoost", "XGBoost", "NaiveBayes", None]),
            params=rng.choice(param_sets),
            **{
                name: rng.choice([*EDGE_CASE_METRICS, rng.random()]) for name in METRICS
            },
        )
        for index in range(200)
    ]
    return [
        *rows,
        builders.run("unmeasured", None, experiment="idle", model_name=None),
        builders.run("unsaved", 0.99),
        builders.run("boosted", 0.9, started_at=at(days=1)),
        builders.run("bayes", 0.9),
        builders.run("forest", 0.7),
        builders.run("linear", nan),
    ]


def _make_metric_files(rng: random.Random) -> list[dict]:
    timestamps = [
        "20250309_023000",
        "20250230_120000",
        "20250101_236000",
        "2025011_1200000",
        "x",
    ]
    suffixes = [".parquet", ".parquet", ".parquet.tmp"]
    rows = [
        {
            "file_name": f"{index}/m_metrics_{rng.choice(timestamps)}{rng.choice(suffixes)}",
            "run_date": rng.choice(
                ["2025-03-08", "2025-03-09", "2025-04-01", "2025-3-9", ""]
            ),
            "model_name": rng.choice(["AdaBoost", "XGBoost", f"Rare{index % 20}"]),
            "tp": rng.choice([None, index]),
            "actual_ratio": rng.choice([0.5, 0.0, 0.25, None, nan]),
            "predicted_ratio": rng.choice([0.55, 0.05, 0.45, 0.2, inf]),
            **{name: rng.choice(EDGE_CASE_METRICS) for name in METRICS},
        }
        for index in range(80)
    ]
    return rows + rows[:8]


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(1)
    tables = {
        "customer_csv_lines": _make_csv_lines(),
        "churn_train": _make_customers(300, seed=0),
        "churn_test": _make_customers(90, seed=1),
        "scoring_requests": _make_requests(rng),
        "prediction_log": _make_predictions(rng),
        "churn_outcomes": _make_outcomes(rng),
        "experiment_runs": _make_runs(rng),
        "monitoring_logs": _make_metric_files(rng),
        "saved_models": [
            builders.make_saved_model("linear", "LogisticRegression"),
            builders.make_saved_model("bayes", "NaiveBayes"),
            builders.make_saved_model(
                "forest", "RandomForest", "mean", trees=5, linear=False
            ),
            builders.make_saved_model("boosted", "XGBoost", trees=4),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        builders.append_input_file(folder, name, rows[::2])
        builders.append_input_file(folder, name, rows[1::2])
