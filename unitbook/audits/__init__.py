"""Data quality checks for registry rows that reports would silently drop, duplicate or miscount."""
