"""Turn forum comments into sentiment signals, portfolio weights and backtests on Apache Spark."""

__version__ = "0.1.0"
