"""Feature sets for the churn, retention, lifetime value and segment models."""
