"""Provider comparison and relationship reports."""
