"""Processing of personal data erasure requests."""
