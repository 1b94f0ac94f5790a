"""Jobs that run claims through a grouper and write its responses."""
