"""Detect license notices anywhere in a document."""

from tickerchorus.llm.licenses.scan import ScanSettings, scan_licenses
from tickerchorus.llm.licenses.templates import NOTICES

__all__ = ["NOTICES", "ScanSettings", "scan_licenses"]
