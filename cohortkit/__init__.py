"""Spark jobs that compute game analytics KPIs and scores from events, ledgers and ad reports."""

__version__ = "0.1.0"
