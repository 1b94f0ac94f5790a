"""Data quality checks for claim lines, requests, responses and lookup tables."""
