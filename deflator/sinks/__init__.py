"""File sinks: run-partitioned archives and snapshots, history CSV and published Parquet."""

__all__ = [
]
