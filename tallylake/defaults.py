"""Default business calendar settings and event names, used unless a caller overrides them."""

from datetime import date, datetime

# The business day is the date at UTC+9.
BUSINESS_OFFSET_HOURS = 9

# The steps of the purchase funnel, in order.
FUNNEL_STEPS = ("item_view", "cart_add", "checkout_view", "purchase")
CHECKOUT_VIEW = "checkout_view"
PURCHASE = "purchase"

# Fixed reference times for reports, in UTC. Jobs never read the wall clock, so reruns are
# deterministic.
NOW = datetime(2026, 9, 17, 15)
LAST_DUMP_AT = datetime(2026, 9, 16, 15)
TODAY = date(2026, 9, 17)
REPORT_DAY = date(2026, 9, 16)
