"""DuckDB SQL queries for segmentation, messaging and campaign metrics."""

from winback.operators.campaigns import TEMPLATES
from winback.plans.churn_sql import HAZARD_SCORES
from winback.plans.shared_sql import (
    AS_OF,
    DATED_ORDERS,
    PURCHASE_LOG,
    SALES,
    exact_quantile,
)


def _buyers_with_thresholds_sql(condition: str = "true") -> str:
    return f"""(
        WITH buyers AS (
            SELECT customer_id, coalesce(sum(purchase_amount), 0)::DECIMAL(18, 2) AS clv,
                   round(avg(sustainability_score), 13) AS engagement
            FROM {PURCHASE_LOG} WHERE {condition} GROUP BY customer_id
        )
        SELECT *, {exact_quantile("buyers", "clv", "0.4")} AS p40,
                  {exact_quantile("buyers", "clv", "0.8")} AS p80
        FROM buyers
    )"""


def _segments_sql(condition: str = "true") -> str:
    return f"""
        SELECT customer_id, clv, engagement AS sustainability_engagement,
               CASE WHEN clv > p80 THEN if(engagement > 0.6, 'eco_champions', 'traditional_premium')
                    WHEN clv > p40 THEN if(engagement > 0.4, 'eco_adopters', 'traditional_medium')
                    ELSE 'low_value' END AS segment
        FROM {_buyers_with_thresholds_sql(condition)}
    """


def _quintile_score_sql(metric_expr: str) -> str:
    thresholds = (
        exact_quantile("totals", metric_expr, quantile)
        for quantile in ("0.2", "0.4", "0.6", "0.8")
    )
    return " + ".join(
        ["1", *(f"({metric_expr} > {threshold})::INT" for threshold in thresholds)]
    )


VALUE_SEGMENTS = _segments_sql()

RFM_SCORES = f"""
    WITH totals AS (
        SELECT customer_id, {AS_OF} - max(order_date) AS recency_days, count(*) AS order_count,
               coalesce(sum(order_value), 0)::DECIMAL(18, 2) AS total_spent
        FROM {DATED_ORDERS} WHERE customer_id IS NOT NULL AND order_date <= {AS_OF}
        GROUP BY customer_id
    )
    SELECT *, {_quintile_score_sql("(-recency_days)")} AS recency_score,
           {_quintile_score_sql("order_count")} AS frequency_score, {_quintile_score_sql("total_spent")} AS monetary_score
    FROM totals
"""

SEGMENT_PROFILES = f"""
    SELECT segment_id, count(clv) AS customer_count, min(clv) AS clv_min, max(clv) AS clv_max,
           avg(engagement) AS sustainability_score, retention_risk
    FROM (
        VALUES ('eco_champions', 'Low'), ('eco_adopters', 'Medium'), ('traditional_premium', 'Low')
    ) audiences(segment_id, retention_risk)
    LEFT JOIN (
        SELECT *, CASE WHEN clv > p80 AND engagement > 0.6 THEN 'eco_champions'
                       WHEN clv BETWEEN p40 AND p80 AND engagement > 0.4 THEN 'eco_adopters'
                       WHEN clv > p80 AND engagement <= 0.4 THEN 'traditional_premium'
                  END AS segment_id
        FROM {_buyers_with_thresholds_sql()}
    ) USING (segment_id)
    GROUP BY ALL
"""

SEGMENT_TRANSITIONS = f"""
    SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY from_segment) AS share
    FROM (
        SELECT coalesce(earlier.segment, 'new') AS from_segment, latest.segment AS to_segment,
               count(*) AS customer_count
        FROM ({VALUE_SEGMENTS}) latest
        LEFT JOIN ({_segments_sql("purchase_date <= '2024-04-30'")}) earlier USING (customer_id)
        GROUP BY ALL
    )
"""

MESSAGES = f"""
    SELECT customer_id, message_segment, coalesce(name || ', ', '') || heading AS subject,
           cta, offer, name IS NOT NULL AS personalized
    FROM (
        SELECT customer_id,
               if(segment IN ('eco_champions', 'eco_adopters'), segment, 'traditional_premium')
                   AS message_segment,
               (SELECT customer_name FROM purchases p
                WHERE p.customer_id = s.customer_id AND customer_name <> ''
                ORDER BY purchase_date DESC, purchase_id DESC LIMIT 1) AS name
        FROM ({VALUE_SEGMENTS}) s
    )
    JOIN (
        VALUES ('eco_champions', 'Exclusive Sustainable Collection Just for You',
                'Shop Sustainable Collection', '15% off + free carbon-neutral shipping'),
               ('eco_adopters', 'Small Steps, Big Impact - Sustainable Choices',
                'Explore Eco-Friendly Options', '10% off sustainable products'),
               ('traditional_premium', 'Premium Quality, Exclusive Access',
                'Shop Premium Collection', '20% off premium range')
    ) templates(message_segment, heading, cta, offer) USING (message_segment)
"""

_CAMPAIGN = f"""(
    SELECT customer_id, segment, clv, hazard_score AS churn_probability, risk_level,
           (CASE WHEN segment = 'eco_champions' THEN 0.22
                 WHEN segment = 'eco_adopters' AND hazard_score > 0.4 THEN 0.15
            END * clv)::DECIMAL(20, 4) AS expected_uplift
    FROM ({VALUE_SEGMENTS}) LEFT JOIN ({HAZARD_SCORES}) USING (customer_id)
)"""

CAMPAIGN_TARGETS = f"""
    SELECT * EXCLUDE (risk_level) FROM {_CAMPAIGN} WHERE expected_uplift IS NOT NULL
"""

MAILING_LIST = f"""
    SELECT customer_id, preferred_contact_method, segment, subject,
           if(segment = 'eco_champions', '{TEMPLATES["eco_champions"].content}',
              '{TEMPLATES["eco_adopters"].content}') AS content,
           cta, offer
    FROM ({CAMPAIGN_TARGETS}) JOIN ({MESSAGES}) USING (customer_id)
    JOIN customers USING (customer_id)
    WHERE lower(trim(account_status)) NOT IN ('suspended', 'closed', 'banned')
      AND customer_id NOT IN (
          SELECT customer_id FROM email_campaigns WHERE unsubscribed_date IS NOT NULL
      )
"""

CAMPAIGN_SUMMARY = f"""
    SELECT count(*) AS total_customers, count(expected_uplift) AS targeted_customers,
           targeted_customers / nullif(total_customers, 0) AS targeting_rate,
           coalesce(sum(expected_uplift) FILTER (segment = 'eco_champions'), 0)::DECIMAL(20, 4)
               AS eco_champions_uplift,
           coalesce(sum(expected_uplift) FILTER (segment = 'eco_adopters'), 0)::DECIMAL(20, 4)
               AS eco_adopters_uplift,
           (eco_champions_uplift + eco_adopters_uplift)::DECIMAL(20, 4) AS total_uplift,
           count(*) FILTER (segment = 'eco_champions') AS eco_champions,
           count(*) FILTER (segment = 'eco_adopters') AS eco_adopters,
           count(*) FILTER (segment = 'traditional_premium') AS traditional_premium,
           count(*) FILTER (segment = 'traditional_medium') AS traditional_medium,
           count(*) FILTER (segment = 'low_value') AS low_value,
           count(*) FILTER (risk_level = 'High') AS risk_high,
           count(*) FILTER (risk_level = 'Medium') AS risk_medium,
           count(*) FILTER (risk_level = 'Low') AS risk_low,
           count(*) FILTER (risk_level IS NULL) AS risk_unknown
    FROM {_CAMPAIGN}
"""

CAMPAIGN_ROI = f"""
    WITH credited AS (
        SELECT campaign_id, customer_id,
               coalesce(order_value, 0) - coalesce(discount_applied, 0) AS paid
        FROM {SALES} JOIN email_campaigns USING (customer_id)
        WHERE clicked_date::DATE BETWEEN order_date - 7 AND order_date
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY clicked_date DESC, campaign_record_id DESC
        ) = 1
    ),
    figures AS (
        SELECT campaign_id, coalesce(mails, 0) AS sent, coalesce(booked, 0)::DECIMAL(18, 2) AS cost,
               count(paid) AS credited_orders, count(DISTINCT customer_id) AS buyers,
               coalesce(sum(paid), 0)::DECIMAL(18, 2) AS revenue
        FROM (
            SELECT campaign_id, count(*) AS mails
            FROM (SELECT DISTINCT * FROM email_campaigns) GROUP BY ALL
        )
        FULL JOIN (
            SELECT campaign_id, sum(amount) AS booked
            FROM (SELECT DISTINCT * FROM campaign_costs) GROUP BY ALL
        ) USING (campaign_id)
        LEFT JOIN credited USING (campaign_id)
        GROUP BY ALL
    )
    SELECT *, if(cost > 0, (revenue - cost) / cost, NULL) AS roi,
           if(cost > 0, revenue >= 4 * cost, NULL) AS meets_target
    FROM figures
"""

CAMPAIGN_FUNNEL = """
    SELECT campaign_id, campaign_type, count(*) AS sent, count(opened_date) AS opened,
           count(clicked_date) AS clicked, count(unsubscribed_date) AS unsubscribed,
           count(*) FILTER (ordered) AS converted, opened / sent AS open_rate,
           clicked / sent AS click_rate, converted / sent AS conversion_rate
    FROM (
        SELECT DISTINCT *, EXISTS (
            SELECT 1 FROM customer_orders o
            WHERE o.customer_id = e.customer_id AND order_date BETWEEN sent_date AND sent_date + 7
        ) AS ordered
        FROM email_campaigns e
    )
    GROUP BY campaign_id, campaign_type
"""
