"""Event lake layout, maintenance, business-day queries and scan costs."""
