"""Daily business metrics and data for the daily report."""
