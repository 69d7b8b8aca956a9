"""Groundswell detects communities with surging comment rates in batch and streaming data."""

from groundswell.settings import TrendRule

__all__ = ["TrendRule"]
