"""Generate a small shop dataset of edge cases. All data is synthetic, including malformed text.

Values are sampled from short lists at and around the jobs' thresholds, so ties and boundary
cases are common. Keys are skewed: customer 1, product 1, one order and one session each account
for a third of the related rows.
"""

import random
from datetime import datetime, time, timedelta

from tests.support import days_ago

CUSTOMERS = 70
PRODUCTS = 14
PROMOTIONS = 8
ORDERS = 330
SESSIONS = 120

AGES = (
    -3,
    0,
    1,
    7,
    8,
    29,
    30,
    31,
    38,
    59,
    60,
    61,
    89,
    90,
    91,
    92,
    97,
    179,
    180,
    181,
    269,
    270,
)
AGES += (365, 366, 455, 456, 457, 546, 730, 731, 822)
AMOUNTS = (
    None,
    "0.00",
    "-0.01",
    "-40.05",
    "0.05",
    "10.00",
    "10.01",
    "19.99",
    "100.00",
    "115.00",
)
EDGE_CASE_TEXTS = (
    "plain",
    "a,b",
    'say "hi"',
    "back\\slash",
    "end\\",
    "two\nlines",
    " padded ",
    "naïve 🌿",
)
EDGE_CASE_TEXTS += ("#1",)
ORDER_STATUSES = ("delivered", "shipped", "processing") * 3 + ("failed", " shipped")
DURATIONS = (-5, 0, 30, 30, 60, 4000)
RETURN_DATES = (
    None,
    "",
    "soon",
    "2023-02-30",
    "14/03/2024",
    "2024-1-5",
    "2024-01-05T10:00:00",
)
RETURN_DATES += (
    "2024-01-05 25:00:00",
    " 2023-05-17 ",
    "2024-02-29 23:59:59",
    "2024-05-02",
)
REFUNDS = (
    None,
    "",
    "pending",
    "18,40",
    "$9.50",
    "1e3",
    ".5",
    "5.",
    "999999.995",
    "999999.994",
)
REFUNDS += ("+42", " 41.905 ", "-41.905", "007.10", "٤٢")


def generate_edge_case_tables(seed):
    """Return generated records for every table, keyed by table name."""
    return _RecordFactory(random.Random(seed)).tables()


class _RecordFactory:
    def __init__(self, rng):
        self.generator = rng

    def tables(self):
        sessions = [self.session(i) for i in range(SESSIONS)]
        feeds = {
            "customer_orders": [self.order(i) for i in range(1, ORDERS + 1)],
            "order_items": [self.line(i) for i in range(520)],
            "order_returns": [self.refund(i) for i in range(90)],
            "website_sessions": sessions,
            "product_views": [self.view(i, self.any(*sessions)) for i in range(400)],
            "email_campaigns": [self.mail(i) for i in range(300)],
        }
        return {
            "customers": [self.customer(i) for i in range(1, CUSTOMERS + 1)],
            "account_status_history": [self.status(i) for i in range(1, 121)],
            "products": [self.product(i) for i in range(1, PRODUCTS + 1)],
            "product_pricing": [self.price(i) for i in range(1, 41)],
            "promotions": [self.promotion(i) for i in range(1, PROMOTIONS + 1)],
            "purchases": [self.purchase(i) for i in range(1, 301)],
            **{name: self.with_repeats(rows) for name, rows in feeds.items()},
            "campaign_costs": self.with_repeats([self.cost(i) for i in range(20)]),
        }

    def any(self, *choices):
        return self.generator.choice(choices)

    def key(self, max_id):
        """Return a foreign key skewed towards 1. Values just above ``max_id`` are orphan keys."""
        return (
            1
            if self.generator.random() < 1 / 3
            else self.generator.randint(2, max_id + 3)
        )

    def day(self):
        return days_ago(self.any(*AGES))

    def moment(self):
        return datetime.combine(
            self.day(), self.any(time.min, time(2, 30), time(12), time.max)
        )

    def account_status(self):
        return self.any(
            *["active"] * 7, "inactive", "suspended", "closed", "Active", "active "
        )

    def with_repeats(self, rows):
        return rows + self.generator.choices(rows, k=len(rows) // 10) + [rows[-1]] * 15

    def customer(self, customer_id):
        tenure_days = self.any(-5, 59, 60, 87, 90, 91, 179, 180, 1000, 1001)
        return {
            "customer_id": customer_id,
            "registration_date": (
                None if customer_id % 11 == 0 else days_ago(tenure_days)
            ),
            "customer_segment": self.any(
                *["high_value", "mid_value", "low_value"] * 3, "unknown"
            ),
            "acquisition_channel": self.any(
                None, "nan", "direct", "Direct", "ｚ", "🌿", "é"
            ),
            "geographic_region": self.any(*EDGE_CASE_TEXTS),
            "account_status": "active" if customer_id == 1 else self.account_status(),
            "preferred_contact_method": "email",
        }

    def status(self, index):
        return {
            "status_id": index**2,
            "customer_id": self.key(CUSTOMERS),
            "status": self.account_status(),
            "status_date": self.day(),
            "reason": self.any(None, "", *EDGE_CASE_TEXTS),
        }

    def order(self, index):
        return {
            "order_id": f"order-{index}",
            "customer_id": None if index % 37 == 0 else self.key(CUSTOMERS),
            "order_date": None if index % 23 == 0 else self.day(),
            "order_value": "99999999.99" if index == ORDERS - 1 else self.any(*AMOUNTS),
            "order_status": self.any(*ORDER_STATUSES),
            "payment_method": self.any("wallet", "Wallet", "card"),
            "shipping_method": "standard",
            "discount_applied": self.any(None, "0.00", "2.50"),
            "promotion_id": self.any(None, self.key(PROMOTIONS)),
            "_batch_date": self.day(),
        }

    def line(self, index):
        order_index = self.key(ORDERS - 10) if index % 40 else ORDERS + index
        return {
            "order_item_id": str(index),
            "order_id": f"order-{order_index}",
            "product_id": self.key(PRODUCTS),
            "quantity": self.any(None, -1, 0, 1, 1, 1, 2, 3, 7),
            "unit_price": self.any(*AMOUNTS),
            "discount_rate": self.any(
                None, "0", "1", "0.5", "0.3333", "-0.0001", "1.0001"
            ),
        }

    def refund(self, index):
        return {
            "return_id": f"return-{index}",
            "order_id": f"order-{self.key(ORDERS + 20)}",
            "return_date": RETURN_DATES[index % len(RETURN_DATES)],
            "return_reason": self.any(*EDGE_CASE_TEXTS),
            "refund_amount": REFUNDS[index % len(REFUNDS)],
            "_clerk_note": self.any(None, "", "note " * 2000),
        }

    def product(self, product_id):
        return {
            "product_id": product_id,
            "category": self.any(
                None, "(none)", "Books", "Books", "books", "Home, Garden"
            ),
            "subcategory": self.any(*EDGE_CASE_TEXTS),
            "brand": self.any(*EDGE_CASE_TEXTS),
            "price_tier": self.any("budget", "mid_range", "Premium"),
            "seasonality_flag": product_id % 2 == 0,
            "base_price": "10.00" if product_id == 1 else self.any(*AMOUNTS),
            "created_date": self.day(),
        }

    def price(self, pricing_id):
        return {
            "pricing_id": pricing_id,
            "product_id": self.key(PRODUCTS),
            "effective_date": self.day(),
            "price": self.any(*AMOUNTS),
            "pricing_strategy": self.any("regular", "clearance"),
            "end_date": self.any(None, self.day()),
        }

    def promotion(self, promotion_id):
        start_date = self.day()
        return {
            "promotion_id": promotion_id,
            "promotion_name": EDGE_CASE_TEXTS[promotion_id],
            "discount_percentage": self.any(None, "0.1", "0.5", "0.3333"),
            "start_date": start_date,
            "end_date": start_date
            + timedelta(days=(30, -1, 0, 1, 7, 90, 365, 5000)[promotion_id - 1]),
            "promotion_type": "sale",
        }

    def session(self, index):
        is_hot_key = index % 3 == 0
        return {
            "session_id": "visit-0" if is_hot_key else f"visit-{index // 2}",
            "customer_id": self.any(1, 1, 2) if is_hot_key else self.key(CUSTOMERS),
            "session_start": self.moment(),
            "session_duration_minutes": 10**15 if index == 50 else self.any(*DURATIONS),
            "pages_viewed": self.any(1, 2),
            "device_type": self.any("mobile", "desktop"),
            "referrer_source": self.any(None, "", *EDGE_CASE_TEXTS),
        }

    def view(self, index, session):
        minutes = self.any(0, 10, 30, 60, 3000)
        offset = timedelta(minutes=minutes, microseconds=self.any(-1, 0, 0, 1))
        return {
            "view_id": f"view-{index}",
            "customer_id": session["customer_id"] if index % 9 else self.key(CUSTOMERS),
            "product_id": self.key(PRODUCTS - 5) if index % 20 else 99,
            "view_timestamp": session["session_start"] + offset,
            "session_id": session["session_id"] if index % 13 else "visit-unknown",
            "_batch_date": self.day(),
        }

    def mail(self, index):
        return {
            "campaign_record_id": f"mail-{index}",
            "campaign_id": self.any("spring", "summer", "Summer"),
            "customer_id": self.key(CUSTOMERS),
            "sent_date": self.day(),
            "opened_date": self.any(None, self.moment()),
            "clicked_date": self.any(None, None, self.moment()),
            "unsubscribed_date": None if index % 12 else self.moment(),
            "campaign_type": self.any("retention", "newsletter"),
            "promotion_id": self.any(None, self.key(PROMOTIONS)),
        }

    def cost(self, cost_id):
        return {
            "cost_id": cost_id,
            "campaign_id": self.any("spring", "summer", "summer ", "never sent"),
            "cost_date": self.day(),
            "cost_type": "creative",
            "amount": self.any(*AMOUNTS),
        }

    def purchase(self, purchase_id):
        return {
            "purchase_id": purchase_id,
            "customer_id": self.key(CUSTOMERS),
            "purchase_date": self.day(),
            "purchase_amount": self.any(*AMOUNTS),
            "is_eco_product": self.any(None, 0, 1),
            "sustainability_score": self.any(
                None, float("nan"), 0.0, 0.25, 0.5, 0.75, 1.0
            ),
            "customer_name": self.any(None, "", " ", *EDGE_CASE_TEXTS),
        }
