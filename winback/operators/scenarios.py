"""What-if projections of a retention campaign over the coming year."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from winback.functions.numbers import null_to_zero, safe_divide
from winback.functions.shapes import explode_records, map_lookup
from winback.operators.campaigns import UPLIFT_RATES


@dataclass(frozen=True)
class ScenarioAssumptions:
    """Planning assumptions that cannot be derived from the source tables.

    Attributes:
        contact_cost: The annual cost of messaging one customer.
        generic_uplift: The default uplift for segments missing from ``UPLIFT_RATES``.
        saved_share: The share of would-be churners retained, among those who respond to a message.
        offer_discounts: The discount offered to each segment.
        generic_discount: The discount offered in the default message.
    """

    contact_cost: float = 2.0
    generic_uplift: float = 0.05
    saved_share: float = 0.10
    offer_discounts: Mapping[str, float] = field(
        default_factory=lambda: {"eco_champions": 0.15, "eco_adopters": 0.10}
    )
    generic_discount: float = 0.20


def project_scenarios(
    buyers: DataFrame, emails: DataFrame, assumptions: ScenarioAssumptions
) -> DataFrame:
    """Project revenue, repeat purchases, cost and ROI per segment under four scenarios.

    ``buyers`` must contain ``segment``, ``targeted``, ``staying_chance``, ``revenue_if_staying``
    and ``purchases_if_staying``. Messaging raises retained customers' spend by the segment's
    planned uplift and recovers a share of the at-risk spend. 'no_contact' is the baseline. In
    'targeted' all targeted customers respond, 'targeted_cautious' scales the response by the email
    open rate, and 'everyone_cautious' applies that rate to all buyers. Unsubscribed customers are
    never contacted. Cost is the contact cost plus the discount on spend, weighted by click rate.
    """
    retention_prob = col("staying_chance")
    metrics = {"customers": lit(1)}
    for name in ("revenue", "purchases"):
        metrics[name] = col(f"{name}_if_staying") * retention_prob
        metrics[f"{name}_at_risk"] = col(f"{name}_if_staying") * (1 - retention_prob)

    def sum_metrics_where(condition: Column) -> Column:
        sums = {name: F.sum(when(condition, value)) for name, value in metrics.items()}
        return struct(
            *(null_to_zero(total).alias(name) for name, total in sums.items())
        )

    is_reachable = null_to_zero("unsubscribed") == 0
    segments = (
        buyers.join(_aggregate_email_history(emails), "customer_id", "left")
        .groupBy("segment")
        .agg(
            sum_metrics_where(lit(True)).alias("all"),
            sum_metrics_where(lit(False)).alias("nobody"),
            sum_metrics_where(is_reachable & col("targeted")).alias("targets"),
            sum_metrics_where(is_reachable).alias("reachable"),
            null_to_zero(safe_divide(F.sum("opened"), F.sum("sent"))).alias(
                "open_rate"
            ),
            null_to_zero(safe_divide(F.sum("clicked"), F.sum("sent"))).alias(
                "click_rate"
            ),
        )
    )
    scenarios = explode_records(
        {"scenario": name, "audience": col(audience), "response": response_rate}
        for name, audience, response_rate in (
            ("no_contact", "nobody", 0.0),
            ("targeted", "targets", 1.0),
            ("targeted_cautious", "targets", col("open_rate")),
            ("everyone_cautious", "reachable", col("open_rate")),
        )
    )
    return segments.select("*", scenarios).select(
        "segment", "scenario", *_scenario_metrics(assumptions)
    )


def _scenario_metrics(assumptions: ScenarioAssumptions) -> list[Column]:
    segment = col("segment")
    baseline = col("all")
    audience = col("audience")
    uplift = map_lookup(segment, UPLIFT_RATES, assumptions.generic_uplift)
    discount = map_lookup(
        segment, assumptions.offer_discounts, assumptions.generic_discount
    )

    def compute_incremental(metric: str) -> Column:
        recovered = audience[f"{metric}_at_risk"] * assumptions.saved_share
        return (audience[metric] * uplift + recovered) * col("response")

    incremental_revenue = compute_incremental("revenue")
    discount_cost = (
        (audience.revenue + incremental_revenue) * col("click_rate") * discount
    )
    cost = audience.customers * assumptions.contact_cost + discount_cost
    return [
        baseline.customers.alias("customer_count"),
        audience.customers.alias("contacted"),
        baseline.revenue.alias("baseline_revenue"),
        incremental_revenue.alias("added_revenue"),
        baseline.purchases.alias("baseline_repeat_purchases"),
        compute_incremental("purchases").alias("added_repeat_purchases"),
        cost.alias("campaign_cost"),
        safe_divide(incremental_revenue - cost, cost).alias("roi"),
    ]


def _aggregate_email_history(emails: DataFrame) -> DataFrame:
    events = ("opened", "clicked", "unsubscribed")
    event_flags = (col(f"{event}_date").isNotNull().alias(event) for event in events)
    return (
        emails.select("campaign_record_id", "customer_id", *event_flags)
        .distinct()
        .groupBy("customer_id")
        .agg(
            count("*").alias("sent"),
            *(count_if(event).alias(event) for event in events),
        )
    )
