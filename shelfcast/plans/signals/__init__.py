"""Cross-warehouse leading indicators of demand."""
