"""Frequent pattern mining for codes that are billed together."""
