"""Data completeness and sanity checks that run before publishing."""
