"""Retention campaign targeting, message personalisation and expected uplift."""

from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    nullif,
    trim,
    when,
)

from winback.functions.numbers import null_to_zero, safe_divide
from winback.functions.risk import MEDIUM_RISK
from winback.functions.shapes import map_lookup
from winback.operators.segments import SEGMENTS

UPLIFT_TYPE = "decimal(20,4)"


@dataclass(frozen=True)
class MessageTemplate:
    """The campaign message template for a customer segment."""

    subject: str
    content: str
    cta: str
    offer: str


# Message templates by segment. Unlisted segments fall back to DEFAULT_TEMPLATE.
TEMPLATES = {
    "eco_champions": MessageTemplate(
        subject="Exclusive Sustainable Collection Just for You",
        content="You pick greener goods more often than most, so you see the new ones first.",
        cta="Shop Sustainable Collection",
        offer="15% off + free carbon-neutral shipping",
    ),
    "eco_adopters": MessageTemplate(
        subject="Small Steps, Big Impact - Sustainable Choices",
        content="Liked your recent eco picks? We have gathered a few easy swaps to try next.",
        cta="Explore Eco-Friendly Options",
        offer="10% off sustainable products",
    ),
    "traditional_premium": MessageTemplate(
        subject="Premium Quality, Exclusive Access",
        content="Thank you for shopping with us so often. Here is a saving on our top range.",
        cta="Shop Premium Collection",
        offer="20% off premium range",
    ),
}
DEFAULT_TEMPLATE = "traditional_premium"

# Assumed uplift for each targeted segment, as a fraction of customer lifetime value.
UPLIFT_RATES = {"eco_champions": Decimal("0.22"), "eco_adopters": Decimal("0.15")}

# Statuses excluded from marketing. As a precaution, matching ignores case and surrounding spaces.
NO_CONTACT_STATUSES = ("suspended", "closed", "banned")

_RISK_LEVELS_BY_COLUMN = {
    "risk_high": "High",
    "risk_medium": "Medium",
    "risk_low": "Low",
    "risk_unknown": None,
}


def with_messages(customers: DataFrame) -> DataFrame:
    """Add the message for each customer's ``segment``, personalised with ``customer_name`` if set.

    The new columns are ``message_segment``, the ``MessageTemplate`` fields and ``personalized``.
    """
    segment = col("segment")
    customer_name = nullif("customer_name", lit(""))
    template_key = when(segment.isin(*TEMPLATES), segment).otherwise(DEFAULT_TEMPLATE)
    message_cols = {
        field: map_lookup(
            template_key,
            {key: getattr(template, field) for key, template in TEMPLATES.items()},
        )
        for field in asdict(TEMPLATES[DEFAULT_TEMPLATE])
    }
    message_cols["subject"] = concat_ws(", ", customer_name, message_cols["subject"])
    return customers.withColumns(
        {
            "message_segment": template_key,
            **message_cols,
            "personalized": customer_name.isNotNull(),
        }
    )


def with_targeting(customers: DataFrame, value_col: str = "clv") -> DataFrame:
    """Add a ``targeted`` flag and, for targeted customers, the ``expected_uplift`` in ``value_col``.

    Eco champions are always targeted. Eco adopters are targeted only if their
    ``churn_probability`` exceeds ``MEDIUM_RISK``.
    """
    segment = col("segment")
    is_at_risk = col("churn_probability") > MEDIUM_RISK
    is_targeted = (segment == "eco_champions") | (
        (segment == "eco_adopters") & is_at_risk
    )
    uplift = when(is_targeted, col(value_col) * map_lookup(segment, UPLIFT_RATES))
    return customers.withColumns(
        {
            "targeted": coalesce(is_targeted, lit(False)),
            "expected_uplift": uplift.cast(UPLIFT_TYPE),
        }
    )


def filter_contactable(
    targets: DataFrame, customers: DataFrame, emails: DataFrame
) -> DataFrame:
    """Keep targets with an open account who never unsubscribed, and add their preferred channel."""
    open_accounts = customers.filter(
        ~lower(trim("account_status")).isin(*NO_CONTACT_STATUSES)
    )
    unsubscribed = emails.filter(col("unsubscribed_date").isNotNull()).select(
        "customer_id"
    )
    subscribed = targets.join(unsubscribed.distinct(), "customer_id", "left_anti")
    channels = open_accounts.select("customer_id", "preferred_contact_method")
    return subscribed.join(channels, "customer_id")


def summarize_campaign(customers: DataFrame) -> DataFrame:
    """Aggregate ``with_targeting`` output into one row of reach, uplift, segment and risk totals."""
    segment = col("segment")

    def sum_uplift(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("expected_uplift")))).cast(
            UPLIFT_TYPE
        )

    return customers.agg(
        count("*").alias("total_customers"),
        count_if("targeted").alias("targeted_customers"),
        safe_divide(count_if("targeted"), count("*")).alias("targeting_rate"),
        *(sum_uplift(segment == name).alias(f"{name}_uplift") for name in UPLIFT_RATES),
        sum_uplift(col("targeted")).alias("total_uplift"),
        *(count_if(segment == name).alias(name) for name in SEGMENTS),
        *(
            count_if(col("risk_level").eqNullSafe(level)).alias(name)
            for name, level in _RISK_LEVELS_BY_COLUMN.items()
        ),
    )
