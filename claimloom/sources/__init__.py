"""Readers and writers for tables, CSV files, schema files and layouts."""
