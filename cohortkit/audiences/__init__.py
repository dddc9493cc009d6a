"""Daily user snapshots, exported incrementally to the email service."""
