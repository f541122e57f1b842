"""Warehouse layers (staging, dimensions, fact, marts) and load audits."""
