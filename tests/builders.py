"""Builders for small test tables and models. All IDs, payments and requests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.config import MODEL_INPUTS
from riskloom.models.model import LOGISTIC, NODE_SCHEMA, ModelInput, RiskModel
from riskloom.sources.schemas import DELIVERED_TRANSACTIONS, RAW_TRANSACTIONS

NAN = float("nan")
HEADER = ",".join(DELIVERED_TRANSACTIONS.names)
VALID_PAYLOAD = dict(zip(MODEL_INPUTS, (1000.0, 1000.0, 2, 12, 15, 6, 2026)))
# Numeric literals beyond double precision, mapped to (int64 value or None, whether the value is an integer).
HIGH_PRECISION_LITERALS = {
    "9007199254740993.0": (9007199254740993, True),
    "9223372036854775807.0": (9223372036854775807, True),
    "1.00000000000000000001": (None, False),
    "1e-400": (None, False),
    "9223372036854775808.5": (None, False),
    "9223372036854775808.50e1": (None, True),
    "922337203685477580800e-2": (None, True),
    "9223372036854775808100e-3": (None, False),
}


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = RAW_TRANSACTIONS
) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path, rows: Iterable[Mapping], schema: StructType = RAW_TRANSACTIONS
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def make_payment(
    customer: str | None, amount: float | None, time: str | None, **overrides
) -> dict:
    row = {
        "transaction_id": "t",
        "customer_id": customer,
        "amount": amount,
        "start_time": time,
    }
    return row | {"ingested_at": datetime(2026, 1, 1)} | overrides


def random_payments(n_customers: int, seed: int = 0) -> list[dict]:
    """Generate payments where less recently active customers pay less and less often. One customer is a hot key."""
    rng, rows = np.random.default_rng(seed), []
    for customer in range(n_customers):
        engagement = rng.random()
        for _ in range(3 * n_customers if customer == 0 else 1 + int(10 * engagement)):
            time = datetime(2025, 11, 1) + timedelta(
                hours=int(rng.integers(200 + 2000 * engagement))
            )
            amount = round(float(rng.normal(50 + 200 * engagement, 40)), 2)
            overrides = {"txn_value": abs(amount), "pricing_strategy": 2}
            rows.append(
                make_payment(
                    f"c{customer}", amount, f"{time.isoformat()}Z", **overrides
                )
            )
    return [
        *rows,
        rows[-1],
        make_payment(None, 5.0, "2026-02-10"),
        make_payment("undated", NAN, "soon", transaction_id=None),
    ]


def training_rows(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate labeled rows where small nighttime payments are risky, with some missing features, labels and customers."""
    rng, rows = np.random.default_rng(seed), []
    for row_id in range(n_rows):
        customer = 1 if rng.random() < 0.2 else int(rng.integers(n_rows // 5))
        is_high_risk = int(customer % 4 == 0)
        amount = round(float(rng.normal(300 - 100 * is_high_risk, 100)), 2)
        rows.append(
            VALID_PAYLOAD
            | {
                "row_id": 3 * row_id,
                "customer_id": None if rng.random() < 0.01 else f"c{customer}",
                "amount": rng.choice([amount, NAN, None], p=[0.96, 0.02, 0.02]),
                "txn_value": round(float(rng.exponential(100)), 2),
                "transaction_hour": int(
                    np.clip(rng.normal(14 - 5 * is_high_risk, 5), 0, 23)
                ),
                "transaction_day": int(rng.integers(1, 29)),
                "product_category": rng.choice(
                    ["bet", "bet" if is_high_risk else "food", "food", "food", None]
                ),
                "channel_id": rng.choice(["app", "App "]).item(),
                "is_high_risk": None if rng.random() < 0.01 else is_high_risk,
            }
        )
    return rows


def make_csv_line(**overrides: str) -> str:
    """Build a transaction CSV line, overriding the defaults with the given raw field values."""
    defaults = {
        "transaction_id": "t",
        "customer_id": "c",
        "amount": "10.50",
        "start_time": "2026-01-05T10:00:00Z",
    }
    return ",".join(
        (defaults | overrides).get(name, "") for name in DELIVERED_TRANSACTIONS.names
    )


def make_request(request_id: int, received_at: datetime, **overrides) -> dict:
    return {
        "request_id": request_id,
        "received_at": received_at,
        "payload": json.dumps(VALID_PAYLOAD | overrides),
    }


def payload_with_year(raw_json: str) -> str:
    """Build an otherwise valid payload with ``raw_json`` as its year, preceded by a decoy year key inside a string."""
    return json.dumps({"note": '"transaction_year": 1.5, \\', **VALID_PAYLOAD}).replace(
        "2026", raw_json
    )


def make_amount_model(
    name: str = "champion", version: int = 1, intercept: float = 0.0
) -> RiskModel:
    """Build a logistic model whose log-odds are ``intercept + (amount - 1000) / 1000``."""
    inputs = [
        ModelInput(feature, 1000.0, 1000.0, 1000.0, float(feature == "amount"))
        for feature in MODEL_INPUTS
    ]
    return RiskModel(LOGISTIC, tuple(inputs), intercept, name=name, version=version)


def random_tree_model(
    family: str, trees: int = 6, depth: int = 5, seed: int = 0
) -> RiskModel:
    """Generate unbalanced trees with thresholds from 0 to 4 that never split on the last feature. The first tree is a
    single leaf, and node numbers are unsorted and non-contiguous."""
    rng, nodes = np.random.default_rng(seed), []

    def build_subtree(tree_index: int, node_no: int, max_depth: int) -> float:
        fields = {"tree_no": 2 * tree_index, "node_no": node_no}
        if max_depth == 0 or (node_no and rng.random() < 0.2):
            fields |= {"cover": float(rng.integers(1, 50)), "leaf_value": rng.random()}
        else:
            left, right = 3 * node_no + 1, 3 * node_no + 2
            fields |= {
                "feature": rng.choice(MODEL_INPUTS[:-1]).item(),
                "threshold": float(rng.integers(5)),
            }
            fields |= {"left_no": left, "right_no": right}
            fields["cover"] = build_subtree(
                tree_index, left, max_depth - 1
            ) + build_subtree(tree_index, right, max_depth - 1)
        nodes.append(fields)
        return fields["cover"]

    for tree_index in range(trees):
        build_subtree(tree_index, 0, depth if tree_index else 0)
    inputs = tuple(ModelInput(feature, 2.0) for feature in MODEL_INPUTS)
    return RiskModel(
        family,
        inputs,
        -trees / 2,
        pa.Table.from_pylist(nodes, NODE_SCHEMA),
        "champion",
        1,
    )


def random_applicants(n_rows: int, seed: int = 0) -> list[dict]:
    """Generate applicants whose features often equal a ``random_tree_model`` threshold.

    Some values are missing, and the last applicant has only an ID.
    """
    rng = np.random.default_rng(seed)
    float_values = [0.0, 0.5, 0.75, 1.0, 2.0, 2.25, 4.0, 9.5, NAN, None]
    int_values = [0, 1, 2, 3, 4, 5, None]
    rows = [
        {"applicant_id": applicant_id}
        | {
            name: rng.choice(float_values if isinstance(default, float) else int_values)
            for name, default in VALID_PAYLOAD.items()
        }
        for applicant_id in range(n_rows - 1)
    ]
    return [*rows, {"applicant_id": n_rows - 1}]
