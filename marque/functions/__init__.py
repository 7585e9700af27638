"""Column-level functions: text cleaning, date parsing and JSON handling."""

from marque.functions import dates, json, text

__all__ = ["dates", "json", "text"]
