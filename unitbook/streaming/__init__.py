"""Structured Streaming jobs that update report metrics incrementally.

Registry rows can be backdated by weeks and late data must not be dropped, so no job uses a
watermark. Each job's final result is independent of arrival order, batching and restarts.
"""
