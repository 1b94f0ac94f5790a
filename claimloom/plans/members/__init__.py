"""Member utilization reports."""
