"""The shop's data model: each table's columns, key, defaults and warehouse layout."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# The date a row first arrived in the feed. All columns with this prefix are internal.
BATCH_DATE = "_batch_date"
INTERNAL_PREFIX = "_"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """One table, as the warehouse stores it and as it is delivered.

    Attributes:
        columns: The stored columns and their types, in order.
        key: The columns that identify a record. Feeds may deliver a record more than once.
        cluster_by: The usual lookup columns; stored files are sorted by them.
        date_column: The column by whose date the stored table is partitioned, if any.
        optional: The only columns that may be null in a row that a validated load accepts.
        defaults: Values that replace a null on loading.
        delivered_as_text: Stored columns that arrive as unparsed text.
        internal: Columns that the delivery adds and the warehouse drops.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    cluster_by: tuple[str, ...]
    date_column: str | None = None
    optional: tuple[str, ...] = ()
    defaults: Mapping[str, int] = field(default_factory=dict)
    delivered_as_text: tuple[str, ...] = ()
    internal: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        """The non-nullable columns, in order. A validated load rejects rows with a null in any."""
        return tuple(name for name in self.columns if name not in self.optional)

    @property
    def delivered_columns(self) -> dict[str, str]:
        """The columns of the raw feed and their types."""
        return {
            **self.columns,
            **dict.fromkeys(self.delivered_as_text, "string"),
            **self.internal,
        }

    @property
    def delivered_schema(self) -> str:
        """The DDL schema of the raw feed."""
        return to_ddl(self.delivered_columns)


CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": "bigint",
        "registration_date": "date",
        "customer_segment": "string",
        "acquisition_channel": "string",
        "geographic_region": "string",
        "account_status": "string",
        "preferred_contact_method": "string",
    },
    key=("customer_id",),
    cluster_by=("customer_segment", "account_status"),
    date_column="registration_date",
)

STATUS_HISTORY = TableSpec(
    "account_status_history",
    {
        "status_id": "bigint",
        "customer_id": "bigint",
        "status": "string",
        "status_date": "date",
        "reason": "string",
        "changed_by_user_id": "bigint",
    },
    key=("status_id",),
    cluster_by=("customer_id", "status"),
    date_column="status_date",
    optional=("reason", "changed_by_user_id"),
)

ORDERS = TableSpec(
    "customer_orders",
    {
        "order_id": "string",
        "customer_id": "bigint",
        "order_date": "date",
        "order_value": "decimal(10,2)",
        "order_status": "string",
        "payment_method": "string",
        "shipping_method": "string",
        "discount_applied": "decimal(8,2)",
        "promotion_id": "bigint",
    },
    key=("order_id",),
    cluster_by=("customer_id", "order_status"),
    date_column="order_date",
    optional=("promotion_id",),
    defaults={"discount_applied": 0},
    internal={BATCH_DATE: "date"},
)

# The columns an order must have to be usable in any analysis.
REQUIRED_ORDER_COLUMNS = ("customer_id", "order_date", "order_value")

ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_item_id": "string",
        "order_id": "string",
        "product_id": "bigint",
        "quantity": "bigint",
        "unit_price": "decimal(8,2)",
        "discount_rate": "decimal(5,4)",
    },
    key=("order_id", "order_item_id"),
    cluster_by=("order_id", "product_id"),
    defaults={"discount_rate": 0},
)

RETURNS = TableSpec(
    "order_returns",
    {
        "return_id": "string",
        "order_id": "string",
        "return_date": "date",
        "return_reason": "string",
        "refund_amount": "decimal(8,2)",
    },
    key=("return_id",),
    cluster_by=("return_reason",),
    date_column="return_date",
    delivered_as_text=("return_date", "refund_amount"),
    internal={"_clerk_note": "string"},
)

PRODUCTS = TableSpec(
    "products",
    {
        "product_id": "bigint",
        "category": "string",
        "subcategory": "string",
        "brand": "string",
        "price_tier": "string",
        "seasonality_flag": "boolean",
        "base_price": "decimal(8,2)",
        "created_date": "date",
    },
    key=("product_id",),
    cluster_by=("category", "price_tier"),
)

PRICING = TableSpec(
    "product_pricing",
    {
        "pricing_id": "bigint",
        "product_id": "bigint",
        "effective_date": "date",
        "price": "decimal(8,2)",
        "pricing_strategy": "string",
        "end_date": "date",
    },
    key=("pricing_id",),
    cluster_by=("product_id", "pricing_strategy"),
    date_column="effective_date",
    optional=("end_date",),
)

PROMOTIONS = TableSpec(
    "promotions",
    {
        "promotion_id": "bigint",
        "promotion_name": "string",
        "discount_percentage": "decimal(5,4)",
        "start_date": "date",
        "end_date": "date",
        "promotion_type": "string",
    },
    key=("promotion_id",),
    cluster_by=("promotion_type",),
    date_column="start_date",
)

SESSIONS = TableSpec(
    "website_sessions",
    {
        "session_id": "string",
        "customer_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_duration_minutes": "bigint",
        "pages_viewed": "bigint",
        "device_type": "string",
        "referrer_source": "string",
    },
    key=("session_id",),
    cluster_by=("customer_id", "device_type"),
    date_column="session_start",
    optional=("referrer_source",),
)

VIEWS = TableSpec(
    "product_views",
    {
        "view_id": "string",
        "customer_id": "bigint",
        "product_id": "bigint",
        "view_timestamp": "timestamp_ntz",
        "session_id": "string",
    },
    key=("view_id",),
    cluster_by=("customer_id", "product_id"),
    date_column="view_timestamp",
    internal={BATCH_DATE: "date"},
)

EMAILS = TableSpec(
    "email_campaigns",
    {
        "campaign_record_id": "string",
        "campaign_id": "string",
        "customer_id": "bigint",
        "sent_date": "date",
        "opened_date": "timestamp_ntz",
        "clicked_date": "timestamp_ntz",
        "unsubscribed_date": "timestamp_ntz",
        "campaign_type": "string",
        "promotion_id": "bigint",
    },
    key=("campaign_record_id",),
    cluster_by=("customer_id", "campaign_type"),
    date_column="sent_date",
    optional=("opened_date", "clicked_date", "unsubscribed_date", "promotion_id"),
)

SUPPORT_TICKETS = TableSpec(
    "customer_support",
    {
        "ticket_id": "string",
        "customer_id": "bigint",
        "created_date": "date",
        "issue_type": "string",
        "resolution_time_hours": "bigint",
        "satisfaction_score": "bigint",
        "status": "string",
    },
    key=("ticket_id",),
    cluster_by=("customer_id", "issue_type"),
    date_column="created_date",
    optional=("resolution_time_hours", "satisfaction_score"),
)

PAYMENT_METHODS = TableSpec(
    "payment_methods",
    {
        "payment_method_id": "bigint",
        "customer_id": "bigint",
        "payment_type": "string",
        "is_active": "boolean",
        "last_used_date": "date",
        "failure_count": "bigint",
        "created_date": "date",
    },
    key=("payment_method_id",),
    cluster_by=("customer_id", "payment_type"),
    date_column="created_date",
    optional=("last_used_date",),
    defaults={"failure_count": 0},
)

PURCHASES = TableSpec(
    "purchases",
    {
        "purchase_id": "bigint",
        "customer_id": "bigint",
        "purchase_date": "date",
        "purchase_amount": "decimal(10,2)",
        "is_eco_product": "int",
        "sustainability_score": "double",
        "customer_name": "string",
    },
    key=("purchase_id",),
    cluster_by=("customer_id",),
    date_column="purchase_date",
    optional=(
        "purchase_amount",
        "is_eco_product",
        "sustainability_score",
        "customer_name",
    ),
)

CAMPAIGN_COSTS = TableSpec(
    "campaign_costs",
    {
        "cost_id": "bigint",
        "campaign_id": "string",
        "cost_date": "date",
        "cost_type": "string",
        "amount": "decimal(10,2)",
    },
    key=("cost_id",),
    cluster_by=("campaign_id",),
    date_column="cost_date",
    optional=("amount",),
)

# The tables in a regular delivery. The others are loaded or exported only when requested by name.
CORE_TABLES = (
    CUSTOMERS,
    STATUS_HISTORY,
    ORDERS,
    ORDER_ITEMS,
    RETURNS,
    PRODUCTS,
    PRICING,
    PROMOTIONS,
    SESSIONS,
    VIEWS,
    EMAILS,
)
CORE_TABLE_NAMES = tuple(spec.name for spec in CORE_TABLES)

TABLES = {
    spec.name: spec
    for spec in (
        *CORE_TABLES,
        SUPPORT_TICKETS,
        PAYMENT_METHODS,
        PURCHASES,
        CAMPAIGN_COSTS,
    )
}


def table_spec(name: str) -> TableSpec:
    """Look up a table spec by name."""
    if name not in TABLES:
        raise ValueError(f"Unknown table {name!r}; choose from {', '.join(TABLES)}")
    return TABLES[name]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key column, its parent table and the child tables that reference it."""

    column: str
    target: TableSpec
    sources: tuple[TableSpec, ...]


FOREIGN_KEYS = (
    ForeignKey(
        "customer_id", CUSTOMERS, (ORDERS, STATUS_HISTORY, SESSIONS, VIEWS, EMAILS)
    ),
    ForeignKey("order_id", ORDERS, (ORDER_ITEMS, RETURNS)),
    ForeignKey("product_id", PRODUCTS, (ORDER_ITEMS, PRICING, VIEWS)),
    ForeignKey("promotion_id", PROMOTIONS, (ORDERS, EMAILS)),
    ForeignKey("session_id", SESSIONS, (VIEWS,)),
)

# Schema of the denormalized extract read by the churn job and the interval study.
EXTRACT_COLUMNS = {
    "customer_id": "bigint",
    "order_id": "string",
    "registration_date": "date",
    "customer_segment": "string",
    "acquisition_channel": "string",
    "account_status": "string",
    "order_date": "date",
    "order_value": "decimal(10,2)",
    "order_status": "string",
    "quantity": "bigint",
    "unit_price": "decimal(8,2)",
    "category": "string",
    "price_tier": "string",
    "base_price": "decimal(8,2)",
    "effective_date": "date",
    "price": "decimal(8,2)",
    "pricing_strategy": "string",
    "price_end_date": "date",
    "promotion_name": "string",
    "promotion_type": "string",
    "discount_percentage": "decimal(5,4)",
    "start_date": "date",
    "promotion_end_date": "date",
}
