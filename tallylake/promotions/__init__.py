"""Benefits and their budgets, and the links between items and discount conditions."""
