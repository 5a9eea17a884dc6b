"""Quality filtering with fixed thresholds, then robust outlier detection per language and source.

Uses only DataFrame operations.
"""

from tickerchorus.llm.quality.rules import QualityRules, assess, keep_good

__all__ = ["QualityRules", "assess", "keep_good"]
