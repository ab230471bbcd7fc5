"""Declared schemas of the tables that jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


DELIVERED_TRANSACTIONS = build_schema(
    transaction_id=TEXT,
    batch_id=TEXT,
    account_id=TEXT,
    subscription_id=TEXT,
    customer_id=TEXT,
    currency_code=TEXT,
    country_code=INT,
    provider_id=TEXT,
    product_id=TEXT,
    product_category=TEXT,
    channel_id=TEXT,
    amount=DOUBLE,
    txn_value=DOUBLE,
    start_time=TEXT,
    pricing_strategy=INT,
    fraud_result=INT,
)

RAW_TRANSACTIONS = build_schema(DELIVERED_TRANSACTIONS, ingested_at=TIME)

_AMOUNT_FIELDS = build_schema(amount=DOUBLE, txn_value=DOUBLE)
_CALENDAR_FIELDS = build_schema(
    transaction_hour=INT,
    transaction_day=INT,
    transaction_month=INT,
    transaction_year=INT,
)
_STRING_FIELDS = build_schema(
    customer_id=TEXT, provider_id=TEXT, product_category=TEXT, channel_id=TEXT
)
_MODEL_INPUT_FIELDS = build_schema(
    _AMOUNT_FIELDS, build_schema(pricing_strategy=INT), _CALENDAR_FIELDS
)
CUSTOMER_AMOUNTS = build_schema(
    total_transaction_amount=DOUBLE,
    average_transaction_amount=DOUBLE,
    transaction_count=BIGINT,
    std_transaction_amount=DOUBLE,
)

PROCESSED = build_schema(
    _STRING_FIELDS,
    _AMOUNT_FIELDS,
    build_schema(pricing_strategy=INT, fraud_result=INT),
    CUSTOMER_AMOUNTS,
    _CALENDAR_FIELDS,
)
LABELED = build_schema(PROCESSED, is_high_risk=INT)
TRAINING_ROWS = build_schema(
    build_schema(row_id=BIGINT),
    _STRING_FIELDS,
    _MODEL_INPUT_FIELDS,
    fraud_result=INT,
    is_high_risk=INT,
)
TRAINING_TABLE = build_schema(build_schema(row_id=BIGINT), LABELED)
APPLICANTS = build_schema(build_schema(applicant_id=BIGINT), _MODEL_INPUT_FIELDS)
EXPORT_LINES = build_schema(line_id=BIGINT, file_name=TEXT, line_no=INT, line_text=TEXT)
SCORE_REQUESTS = build_schema(request_id=BIGINT, received_at=TIME, payload=TEXT)

TRAINING_RUNS = build_schema(
    run_id=BIGINT,
    session_id=BIGINT,
    experiment=TEXT,
    family=TEXT,
    started_at=TIME,
    params=ArrayType(build_schema(param=TEXT, setting=TEXT)),
    test_accuracy=DOUBLE,
    test_precision=DOUBLE,
    test_recall=DOUBLE,
    test_f1=DOUBLE,
    test_roc_auc=DOUBLE,
)

TREE_NODES = build_schema(
    tree_no=INT,
    node_no=INT,
    feature=TEXT,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    cover=DOUBLE,
    leaf_value=DOUBLE,
)

MODEL_REGISTRY = build_schema(
    model_id=BIGINT,
    model_name=TEXT,
    model_version=INT,
    family=TEXT,
    registered_at=TIME,
    intercept=DOUBLE,
    features=ArrayType(
        build_schema(
            feature=TEXT, fill_value=DOUBLE, center=DOUBLE, spread=DOUBLE, coef=DOUBLE
        )
    ),
    nodes=ArrayType(TREE_NODES),
)

SCHEMAS_BY_TABLE = {
    "raw_transactions": RAW_TRANSACTIONS,
    "export_lines": EXPORT_LINES,
    "training_rows": TRAINING_ROWS,
    "applicants": APPLICANTS,
    "score_requests": SCORE_REQUESTS,
    "training_runs": TRAINING_RUNS,
    "model_registry": MODEL_REGISTRY,
}
