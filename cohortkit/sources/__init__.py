"""Data sources and sinks: raw inputs, landed files, stored tables and exports."""
