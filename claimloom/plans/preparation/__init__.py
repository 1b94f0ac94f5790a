"""Conversion of claims to and from the grouper's input format."""
