"""Common table expressions and SQL fragments shared across queries."""

from collections.abc import Iterable

from riskloom.config import CATEGORIES, MODEL_INPUTS

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def union_each(template: str, names: Iterable[str]) -> str:
    return format_each(template, names, " UNION ALL ")


def present(column: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"if(isnan({column}), NULL, {column}::DOUBLE)"


SELECT_NAN_AS_NULL = (
    f"* REPLACE ({present('amount')} AS amount, {present('txn_value')} AS txn_value)"
)


def numeral(expr: str) -> str:
    """Return SQL that parses a string as a double, yielding null unless it is a finite number."""
    is_numeric = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def timed(source: str = "raw_transactions") -> str:
    """Build the ``timed`` CTE, which replaces NaN with null and adds ``exact_amount``, ``wall_time``, ``utc_time``."""
    return rf"""
timed AS (
    SELECT {SELECT_NAN_AS_NULL}, {present("amount")}::DECIMAL(18, 2) AS exact_amount,
        CASE WHEN regexp_full_match(start_time, '{_TIMESTAMP_PATTERN}') AND start_time NOT LIKE '0000%'
            THEN try_cast(regexp_replace(start_time, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END AS wall_time,
        wall_time - to_minutes(CASE WHEN regexp_matches(start_time, '[+-]\d\d:\d\d$')
            THEN (start_time[-6] || '1')::INT * (start_time[-5:-4]::INT * 60 + start_time[-2:]::INT)
            ELSE 0 END) AS utc_time
    FROM {source})"""


def risk_labels(
    name: str = "risk_labels", source: str = "timed", period: str = "0"
) -> str:
    """Build a CTE called ``name`` with each customer's RFM values, ranks, score, threshold and label per ``period``."""
    doubled_rank_template = (
        "CASE WHEN {0} IS NOT NULL THEN rank() OVER (PARTITION BY period ORDER BY {0} {1} NULLS LAST)"
        " + count(*) OVER (PARTITION BY period ORDER BY {0} {1} NULLS LAST) END"
    )
    return f"""
{name} AS (
    WITH totals AS (
        SELECT {period} AS period, customer_id, max(utc_time) AS last_at, count(transaction_id) AS frequency,
            coalesce(sum(exact_amount), 0)::DOUBLE AS monetary, count(amount) AS amount_count
        FROM {source} GROUP BY 1, 2),
    snapshots AS (SELECT period, max(last_at) + INTERVAL 24 HOUR AS snapshot_at FROM totals GROUP BY period),
    rfm AS (
        SELECT *, (epoch_us(snapshot_at) - epoch_us(last_at)) // 86400000000 AS recency
        FROM totals JOIN snapshots USING (period) WHERE customer_id IS NOT NULL),
    doubled AS (
        SELECT *, {doubled_rank_template.format("recency", "ASC")} AS r, {doubled_rank_template.format("frequency", "DESC")} AS f,
            {doubled_rank_template.format("monetary", "DESC")} AS m,
            count(recency) OVER (PARTITION BY period) AS dated, count(*) OVER (PARTITION BY period) AS n
        FROM rfm),
    scored AS (
        SELECT *, r * n + (f + m) * dated AS points,
            quantile_cont(r * n + (f + m) * dated, 0.75) OVER (PARTITION BY period) AS cut
        FROM doubled)
    SELECT *, r / 2 / dated AS recency_rank, f / 2 / n AS frequency_rank, m / 2 / n AS monetary_rank,
        points / (6 * n * dated) AS risk_score, cut / (6 * n * dated) AS threshold,
        coalesce(points >= cut, false)::INT AS is_high_risk
    FROM scored)"""


def amount_statistics(over: str = "") -> str:
    """Return SQL for the amount's sum, mean, count and standard deviation, with an optional ``OVER`` clause."""
    return f"""
        coalesce(sum(exact_amount) {over}, 0)::DOUBLE AS total_transaction_amount,
        (sum(exact_amount) {over})::DOUBLE / count(amount) {over} AS average_transaction_amount,
        count(amount) {over} AS transaction_count,
        CASE WHEN min(amount) {over} < max(amount) {over} THEN stddev_samp(amount) {over} ELSE 0 END
            AS std_transaction_amount"""


CALENDAR_FIELDS = """
        hour(wall_time)::INT AS transaction_hour, day(wall_time)::INT AS transaction_day,
        month(wall_time)::INT AS transaction_month, year(wall_time)::INT AS transaction_year"""

PROCESSED_CTES = f"""
amounts AS (SELECT customer_id, {amount_statistics()} FROM timed WHERE customer_id IS NOT NULL GROUP BY customer_id),
processed AS (
    SELECT customer_id, provider_id, product_category, channel_id, amount, txn_value, pricing_strategy, fraud_result,
        amounts.* EXCLUDE (customer_id), {CALENDAR_FIELDS}
    FROM timed LEFT JOIN amounts USING (customer_id))"""

LABELED_CTES = f"""{PROCESSED_CTES}, {risk_labels()},
labeled AS (SELECT processed.*, is_high_risk FROM processed LEFT JOIN risk_labels USING (customer_id))"""

LABELED_ROWS = "(SELECT * FROM training_rows WHERE is_high_risk IS NOT NULL)"
SERVED_MODEL = "(SELECT * FROM model_registry WHERE model_name = 'champion' ORDER BY model_version DESC LIMIT 1)"


def scored(source: str, models: str = SERVED_MODEL) -> str:
    """Build the ``scored`` CTE with probability ``p`` for each row and model, traversing trees recursively."""
    feature_exprs = ", ".join(map(present, MODEL_INPUTS))
    return f"""
scored AS (
    WITH RECURSIVE models AS {models},
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS place, * FROM {source}),
    filled AS MATERIALIZED (
        SELECT place, model_id, list_transform([{feature_exprs}], lambda x, i: coalesce(x, features[i].fill_value)) AS x
        FROM numbered, models),
    tree_nodes AS MATERIALIZED (
        SELECT *, list_position({list(MODEL_INPUTS)}, feature) AS input_no
        FROM (SELECT model_id, unnest(nodes, recursive := true) FROM models)),
    walk AS (
        SELECT place, model_id, tree_no, node_no FROM filled JOIN tree_nodes USING (model_id) WHERE node_no = 0
        UNION ALL
        SELECT place, model_id, tree_no, if(x[input_no] <= threshold, left_no, right_no)
        FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) JOIN filled USING (place, model_id)
        WHERE feature IS NOT NULL),
    leaves AS (
        SELECT place, model_id, list_sum(list(leaf_value ORDER BY tree_no)) AS total, count(*) AS trees
        FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) WHERE feature IS NULL GROUP BY ALL)
    SELECT numbered.*, model_id, model_name, model_version, family,
        CASE family WHEN 'forest' THEN total / trees ELSE 1 / (1 + exp(-intercept - coalesce(
            total, list_sum(list_transform(features, lambda f, i: f.coef * (x[i] - f.center) / f.spread))))) END AS p
    FROM numbered JOIN filled USING (place) JOIN models USING (model_id) LEFT JOIN leaves USING (place, model_id))"""


def areas(source: str, group_by: str, score: str = "p") -> str:
    """Build the ``areas`` CTE with class counts and ROC AUC per group, using the rank-sum formula."""
    return f"""
areas AS (
    SELECT {group_by}, sum(is_high_risk)::BIGINT AS positives, sum(1 - is_high_risk)::BIGINT AS negatives,
        (sum(is_high_risk * middle) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS middle
        FROM {source} WINDOW w AS (PARTITION BY {group_by} ORDER BY {score}))
    GROUP BY {group_by})"""


def unpivot_categories(source: str, columns: Iterable[str] = CATEGORIES) -> str:
    """Build the ``cells`` CTE, which unpivots non-null categorical values into ``column_name`` and ``category``."""
    select_template = f"SELECT '{{0}}' AS column_name, {{0}}::VARCHAR AS category, * FROM {source} WHERE {{0}} IS NOT NULL"
    return f"cells AS ({union_each(select_template, columns)})"
