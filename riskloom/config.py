"""Column names and defaults shared by all jobs."""

from dataclasses import dataclass

SEED = 42
TEST_SHARE = 0.2
FOLDS = 3
CLUSTERS = 3
LABEL_QUANTILE = 0.75
DECISION_THRESHOLD = 0.5
SERVED_MODEL = "champion"

CUSTOMER = "customer_id"
LABEL = "is_high_risk"
RFM = ("recency", "frequency", "monetary")
MONEY = ("amount", "txn_value")
CATEGORIES = ("product_category", "channel_id", "provider_id", "pricing_strategy")
CALENDAR = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
)
AMOUNT_STATISTICS = (
    "total_transaction_amount",
    "average_transaction_amount",
    "transaction_count",
    "std_transaction_amount",
)
MODEL_INPUTS = (*MONEY, "pricing_strategy", *CALENDAR)


@dataclass(frozen=True)
class TransactionColumns:
    """Column names for the customer, transaction id, time and amount in a transaction table."""

    customer: str = CUSTOMER
    transaction: str = "transaction_id"
    time: str = "start_time"
    amount: str = "amount"


@dataclass(frozen=True)
class LabeledColumns:
    """Column names for the customer, label and optional row id (the sort key) in a labeled table."""

    customer: str = CUSTOMER
    label: str = LABEL
    row_id: str = "row_id"


@dataclass(frozen=True)
class FeatureList:
    """The customer-level features to output, in order."""

    numeric: tuple[str, ...] = (*RFM, "avg_transaction_amount")
    categorical: tuple[str, ...] = ("product_category", "channel_id")


STANDARD_COLUMNS = TransactionColumns()
STANDARD_NAMES = LabeledColumns()
STANDARD_FEATURES = FeatureList()
