"""Reusable column expressions and small per-value helpers."""
