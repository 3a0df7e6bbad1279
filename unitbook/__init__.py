"""PySpark reports, analytics and streaming jobs for a mutual fund's unit registry."""

from unitbook.period import Period
from unitbook.sources.registry import Registry

__all__ = ["Period", "Registry"]
