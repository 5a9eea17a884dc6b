"""CLI entry point. Run ``python -m tickerchorus`` or pass this file to ``spark-submit``."""

from tickerchorus.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
