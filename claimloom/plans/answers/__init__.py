"""Jobs that read, unpack and compare grouper responses."""
