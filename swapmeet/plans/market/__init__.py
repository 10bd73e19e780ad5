"""Marketplace analytics: seller metrics, buyer behavior and trends over time."""
