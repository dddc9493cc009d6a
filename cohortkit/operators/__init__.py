"""Generic, skew-tolerant DataFrame operators parameterized by column name."""
