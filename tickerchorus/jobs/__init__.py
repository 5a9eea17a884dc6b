"""Batch jobs that read input paths and write output paths. Each has a ``python -m tickerchorus`` subcommand."""
