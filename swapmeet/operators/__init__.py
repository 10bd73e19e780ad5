"""Reusable DataFrame operators that are independent of the marketplace domain.

All operators tolerate data skew: work stays distributed even when one key dominates the rows.
"""
