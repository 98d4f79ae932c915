"""DataFrame-to-DataFrame operators over trip records."""
