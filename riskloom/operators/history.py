"""Point-in-time risk labels as of each month end, and customer transitions between labels."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import CUSTOMER, LABEL, RFM, STANDARD_COLUMNS, TransactionColumns
from riskloom.functions.times import add_one_day, as_utc_timestamp, month_start
from riskloom.operators.customers import activity_totals, with_rfm
from riskloom.operators.labels import rank_labels
from riskloom.runtime import create_lookup_df, materialize

MONTH = "month_start"


class MonthlyActivity:
    """Totals per customer and UTC month, used to label every month from a single scan of the transactions."""

    def __init__(
        self, transactions: DataFrame, columns: TransactionColumns = STANDARD_COLUMNS
    ):
        self._customer = columns.customer
        timestamped = transactions.withColumn(
            "_started_at", as_utc_timestamp(transactions.schema[columns.time])
        )
        with_month = timestamped.withColumn(MONTH, month_start(F.col("_started_at")))
        totals = activity_totals(
            with_month, replace(columns, time="_started_at"), by=[MONTH]
        )
        materialized = materialize(
            totals.select(self._customer, MONTH, "frequency", "cents", "last_at")
        )
        self._totals = materialized.filter(F.col(MONTH).isNotNull())
        snapshots = self._totals.groupBy(MONTH).agg(
            add_one_day(F.max("last_at")).cast("string")
        )
        self._snapshots: dict[date, str] = dict(snapshots.collect())

    @property
    def months(self) -> list[date]:
        """The sorted start dates of months that contain a transaction with a valid timestamp."""
        return sorted(self._snapshots)

    def labels(self, months: Sequence[date] | None = None) -> DataFrame:
        """Return one row per month and customer seen to date, labeled from transactions through that month's end."""
        target_months = self.months if months is None else sorted(set(months))
        if missing_months := [
            str(month) for month in target_months if month not in self._snapshots
        ]:
            raise ValueError(
                f"no transaction began in the months starting {missing_months}"
            )
        snapshots = create_lookup_df(
            self._totals.sparkSession,
            [(month, self._snapshots[month]) for month in target_months],
            f"{MONTH} date, _snapshot string",
        )
        running_totals = self._totals_through(target_months).join(snapshots, MONTH)
        rfm = with_rfm(
            running_totals, F.col("_snapshot").cast("timestamp_ntz"), self._customer
        )
        labeled = rank_labels(
            materialize(rfm.select(MONTH, self._customer, *RFM)), by=[MONTH]
        )
        return labeled.select(MONTH, self._customer, *RFM, "risk_score", LABEL)

    def _totals_through(self, months: Sequence[date]) -> DataFrame:
        """Return each customer's running totals for the given months, forward-filled across inactive months."""
        window = Window.partitionBy(self._customer).orderBy(MONTH)
        running_totals = self._totals.select(
            self._customer,
            "last_at",
            F.sum("frequency").over(window).alias("frequency"),
            F.sum("cents").over(window).alias("cents"),
            F.col(MONTH).alias("_from"),
            F.lead(MONTH).over(window).alias("_until"),
        )
        covered_months = F.filter(
            F.lit([month.isoformat() for month in months]).cast("array<date>"),
            lambda month: (month >= F.col("_from"))
            & (F.col("_until").isNull() | (month < F.col("_until"))),
        )
        return running_totals.withColumn(MONTH, F.explode(covered_months))


def label_transitions(history: DataFrame, customer_col: str = CUSTOMER) -> DataFrame:
    """Count monthly customer transitions from each state (``new``, ``low`` or ``high``) to each label."""
    previous_label = F.lag(LABEL).over(Window.partitionBy(customer_col).orderBy(MONTH))
    from_state = (
        F.when(previous_label.isNull(), "new")
        .when(previous_label == 1, "high")
        .otherwise("low")
    )
    transitions = history.select(
        MONTH, from_state.alias("from_state"), F.col(LABEL).alias("to_label")
    )
    counts = transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("customer_count")
    )
    from_state_total = F.sum("customer_count").over(
        Window.partitionBy(MONTH, "from_state")
    )
    return counts.withColumn(
        "transition_share", F.col("customer_count") / from_state_total
    )
