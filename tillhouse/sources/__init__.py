"""Readers for the retail chain's input tables and storage for result tables."""
