"""Structured Streaming jobs: continuous import, totals and reconciliation of uploads."""
