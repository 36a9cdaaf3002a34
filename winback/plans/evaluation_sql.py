"""DuckDB SQL reference queries for evaluating the hazard score and the naive forecast."""

from winback.plans.churn_sql import HAZARD_SCORES
from winback.plans.shared_sql import AS_OF, DATED_ORDERS, exact_quantile

_OUTCOMES_CTE = f"""
    WITH outcomes AS (
        SELECT customer_id, hazard_score, coalesce(sum(order_value), 0) AS revenue,
               {AS_OF} - max(order_date) >= 90 AS churned, hazard_score > 0.5 AS predicted,
               row_number() OVER (ORDER BY hazard_score DESC, customer_id) AS place
        FROM ({HAZARD_SCORES}) JOIN {DATED_ORDERS} USING (customer_id)
        WHERE hazard_score IS NOT NULL
        GROUP BY customer_id, hazard_score
    )
"""

ROC_AUC = f"""
    {_OUTCOMES_CTE},
    ranked AS (
        SELECT score_name, churned,
               rank() OVER (PARTITION BY score_name ORDER BY score)
                   + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mean_rank
        FROM (
            SELECT 'hazard' AS score_name, hazard_score::DOUBLE AS score, churned FROM outcomes
            UNION ALL SELECT 'low_spend', -revenue, churned FROM outcomes
        )
    )
    SELECT score_name, count(*) FILTER (churned) AS positives,
           count(*) FILTER (NOT churned) AS negatives,
           (sum(mean_rank) FILTER (churned) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc
    FROM (VALUES ('hazard'), ('low_spend')) names(score_name) LEFT JOIN ranked USING (score_name)
    GROUP BY score_name
"""

CLASSIFICATION_REPORT = f"""
    {_OUTCOMES_CTE},
    classes AS (
        SELECT label, count(*) FILTER (churned = class AND predicted = class) AS hits,
               count(*) FILTER (churned = class) AS n,
               coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
               coalesce(hits / nullif(n, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (VALUES ('Retained', false), ('Churned', true)) labels(label, class)
        LEFT JOIN outcomes ON true
        GROUP BY label
    )
    SELECT label, coalesce(p, 0) AS precision_score, coalesce(r, 0) AS recall_score,
           coalesce(f, 0) AS f1_score, n::BIGINT AS support,
           (SELECT coalesce(avg((churned = predicted)::INT), 0) FROM outcomes) AS accuracy
    FROM (
        SELECT label, p, r, f, n FROM classes
        UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes
        UNION ALL SELECT 'weighted avg', sum(p * n) / nullif(sum(n), 0),
                         sum(r * n) / nullif(sum(n), 0), sum(f * n) / nullif(sum(n), 0), sum(n)
                  FROM classes
    )
"""

RECALL_BY_VALUE = f"""
    {_OUTCOMES_CTE},
    grouped AS (
        SELECT *, if(revenue > {exact_quantile("outcomes", "revenue", "0.8")},
                     'high_value', 'other') AS value_group
        FROM outcomes
    )
    SELECT value_group, count(customer_id) AS customer_count, count(*) FILTER (churned) AS churners,
           count(*) FILTER (churned AND predicted) AS caught,
           caught / nullif(churners, 0) AS recall_score, recall_score >= 0.70 AS meets_target
    FROM (VALUES ('high_value'), ('other')) names(value_group) LEFT JOIN grouped USING (value_group)
    GROUP BY value_group
"""

PRECISION_AT_K = f"""
    {_OUTCOMES_CTE}
    SELECT k, count(customer_id) AS selected, count(*) FILTER (churned) AS churners,
           churners / nullif(selected, 0) AS precision_at_k, min(hazard_score) AS lowest_score
    FROM (VALUES (10), (100), (1000)) sizes(k) LEFT JOIN outcomes ON place <= k
    GROUP BY k
"""

LIFT_TABLE = f"""
    {_OUTCOMES_CTE},
    tops AS (
        SELECT range::INT AS top_percent,
               ceil((SELECT count(*) FROM outcomes) * range / 100)::BIGINT AS selected
        FROM range(10, 101, 10)
    )
    SELECT top_percent, selected, count(*) FILTER (churned) AS churners,
           churners / (SELECT nullif(count(*), 0) FROM outcomes WHERE churned) AS gain,
           churners / nullif(selected, 0) / (SELECT nullif(avg(churned::INT), 0) FROM outcomes)
               AS lift
    FROM tops LEFT JOIN outcomes ON place <= selected
    GROUP BY top_percent, selected
"""

NAIVE_FORECAST_ERRORS = """
    WITH buyers AS (
        SELECT customer_id, coalesce(sum(purchase_amount), 0) AS forecast,
               (SELECT coalesce(sum(purchase_amount), 0) FROM purchases later
                WHERE later.customer_id = p.customer_id
                  AND later.purchase_date BETWEEN '2023-08-01' AND '2024-07-31') AS actual
        FROM purchases p WHERE purchase_date BETWEEN '2022-08-01' AND '2023-07-31'
        GROUP BY customer_id
    )
    SELECT coalesce(c.customer_segment, 'unknown') AS customer_segment, count(*) AS customer_count,
           sqrt(avg(pow(forecast - actual, 2))) AS rmse,
           count(*) FILTER (actual <> 0) AS nonzero_count,
           100 * avg(abs((forecast - actual) / nullif(actual, 0))) AS mape,
           avg((100 * abs(forecast - actual) <= 15 * abs(actual))::INT) FILTER (actual <> 0)
               AS share_within_margin
    FROM buyers LEFT JOIN customers c USING (customer_id)
    GROUP BY 1
"""
