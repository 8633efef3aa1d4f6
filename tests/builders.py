"""Test data builders. All customers, models and runs are synthetic."""

import json
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscope.schema import FEATURES, CATEGORY_LEVELS, NUMERIC_COLUMNS
from stayscope.sources.tables import SCHEMAS, table_path

BASE_MONDAY = datetime(2025, 3, 3, tzinfo=UTC)

CSV_HEADER = (
    "CustomerID, Age ,Gender,Tenure,Usage Frequency,Support Calls,Payment Delay,"
    "Subscription Type,Contract Length,Total Spend,Last Interaction,Churn"
)


def at(**offset) -> datetime:
    return BASE_MONDAY + timedelta(**offset)


def make_customer(**overrides) -> dict:
    return {
        "age": 35,
        "gender": "Male",
        "tenure": 24,
        "usage_frequency": 10,
        "support_calls": 2,
        "payment_delay": 5,
        "subscription_type": "Basic",
        "contract_length": "Monthly",
        "total_spend": 300.0,
        "last_interaction": 30,
        "churn": 0,
    } | overrides


def make_random_customers(count: int, seed: int = 0) -> list[dict]:
    """Generate distinct valid rows labelled by a noisy rule with a threshold and an interaction."""
    rng, rows = random.Random(seed), {}
    while len(rows) < count:
        row = make_customer(
            age=rng.randint(18, 60),
            tenure=rng.randint(0, 40),
            usage_frequency=rng.randint(0, 30),
            support_calls=rng.randint(0, 9),
            payment_delay=rng.randint(0, 30),
            total_spend=rng.randint(0, 40) * 22.5,
            last_interaction=rng.randint(0, 30),
            **{name: rng.choice(levels) for name, levels in CATEGORY_LEVELS.items()},
        )
        risk = 2.5 * (row["support_calls"] > 5) - row["total_spend"] / 400
        risk += row["payment_delay"] / (
            6 if row["contract_length"] == "Monthly" else 30
        )
        row["churn"] = int(risk + rng.gauss(0, 1) > 1.4)
        rows[tuple(row.values())] = row
    return with_row_keys(rows.values())


def with_row_keys(rows) -> list[dict]:
    return [
        {"row_key": 3 * index + 1, "customerid": index} | row
        for index, row in enumerate(rows)
    ]


def prediction(
    prediction_id: int, probability: float | None = 0.8, **overrides
) -> dict:
    scored_at = overrides.get("scored_at", BASE_MONDAY)
    return (
        make_customer(
            prediction_id=prediction_id,
            customerid=1,
            model_name="AdaBoost",
            scored_at=scored_at,
            logged_at=scored_at,
            probability=probability,
        )
        | overrides
    )


def outcome(
    outcome_id: int, observed_at: datetime, churn: int | None = 1, **overrides
) -> dict:
    timestamps = {"observed_at": observed_at, "received_at": observed_at}
    return (
        {"outcome_id": outcome_id, "customerid": 1, "churn": churn}
        | timestamps
        | overrides
    )


def run(run_id: str, recall: float | None = 0.8, **overrides) -> dict:
    return {
        "run_id": run_id,
        "experiment": "churn_prod",
        "job_name": "job",
        "run_status": "FINISHED",
        "started_at": BASE_MONDAY,
        "ended_at": at(hours=1),
        "model_name": "AdaBoost",
        "params": [],
        "recall": recall,
    } | overrides


def record(**overrides) -> dict:
    """Build a valid input record for a scoring request."""
    codes = {f"{name}_index": 0 for name in CATEGORY_LEVELS}
    return {name: make_customer()[name] for name in NUMERIC_COLUMNS} | codes | overrides


def make_request(request_id: int, *records, **overrides) -> dict:
    metadata = {"request_id": request_id, "received_at": BASE_MONDAY, "caller": "form"}
    return metadata | {"body": json.dumps({"inputs": records})} | overrides


def make_saved_model(
    run_id: str,
    model_name: str,
    link_kind: str = "logistic",
    trees: int = 0,
    linear: bool = True,
) -> dict:
    """Build a random model with unbalanced trees, shuffled nodes and non-contiguous node IDs."""
    rng = random.Random(run_id)
    default_customer = make_customer()
    terms = [
        {
            "feature": name,
            "center": default_customer.get(name, 0.4),
            "spread": default_customer.get(name, 1) / 2,
            "weight": rng.uniform(-0.5, 0.5) * linear,
            "square_weight": rng.uniform(-0.05, 0.05) * (model_name == "NaiveBayes"),
        }
        for name in FEATURES
    ]
    nodes = []

    def grow(tree_no: int, node_no: int, depth: int) -> None:
        node = {"tree_no": tree_no, "node_no": node_no}
        if depth == 0 or rng.random() < 0.15:
            nodes.append(
                node | {"leaf_value": rng.random() - 0.5 * (link_kind == "logistic")}
            )
            return
        left, right = 3 * node_no + 2, 3 * node_no + 1
        split = {
            "feature": rng.choice(FEATURES[1:]),
            "threshold": rng.uniform(-0.7, 1.1),
        }
        nodes.append(
            node | split | {"left_no": left, "right_no": right, "gain": rng.random()}
        )
        grow(tree_no, left, depth - 1)
        grow(tree_no, right, depth - 1)

    for tree_no in range(trees):
        grow(2 * tree_no, 0, 4)
    rng.shuffle(nodes)
    rng.shuffle(terms)
    metadata = {"run_id": run_id, "model_name": model_name, "link_kind": link_kind}
    return metadata | {"intercept": 0.2, "terms": terms, "nodes": nodes}


def _to_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_dataframe(spark: SparkSession, name: str, rows) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def append_input_file(data_dir: Path, name: str, rows) -> None:
    """Append rows to the named input table as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores dotfiles, so write then rename to keep streams from reading a partial file.
    pq.write_table(_to_arrow_table(name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    rows = df.select(*columns or df.columns).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )
