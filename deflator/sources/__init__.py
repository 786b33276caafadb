"""Sources: price workbooks, stored-history CSV files and the rate service."""

__all__ = [
]
