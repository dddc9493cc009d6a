"""Multi-job pipelines and the CLI job registry."""
