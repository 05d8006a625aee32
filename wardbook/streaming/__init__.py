"""Incremental monthly roll-ups with Structured Streaming."""

from wardbook.streaming.monthly import monthly_admissions_stream, monthly_revenue_stream

__all__ = ["monthly_admissions_stream", "monthly_revenue_stream"]
