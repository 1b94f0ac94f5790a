"""Spend reports by group and service line."""
