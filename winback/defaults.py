"""Business defaults. Jobs take them as parameters, so no result depends on the wall clock."""

from datetime import date

# The last business date covered by the source tables.
AS_OF = date(2024, 7, 31)

# Inactivity thresholds, in days since the last order, for at-risk and churned customers.
AT_RISK_DAYS = 60
CHURN_DAYS = 90

# The latest cutoff date with a complete CHURN_DAYS label window by AS_OF.
CHURN_CUTOFF = date(2024, 5, 2)

# The latest cutoff date with a complete one-year label window by AS_OF.
VALUE_CUTOFF = date(2023, 7, 31)

# Customers with revenue above this quantile are classified as high-value.
HIGH_VALUE_QUANTILE = 0.8

SEED = 42
TEST_FRACTION = 0.2
