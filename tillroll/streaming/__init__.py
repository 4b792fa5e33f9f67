"""Structured Streaming loads of landed workbook rows."""

__all__ = []
