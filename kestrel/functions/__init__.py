"""Reusable column expressions and distributed helpers."""
