"""Jobs that apply corrections, reversals and replacements to stored claim lines."""
