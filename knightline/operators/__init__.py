"""DataFrame-to-DataFrame operators over records and games."""
