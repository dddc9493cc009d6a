"""Column expressions shared across jobs. None of them triggers a shuffle or a Spark job."""
