"""Extract the main text of web pages, using other pages from the same site to detect boilerplate."""

from tickerchorus.llm.html.extraction import extract_main_text

__all__ = ["extract_main_text"]
