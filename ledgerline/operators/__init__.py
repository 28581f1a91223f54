"""DataFrame-to-DataFrame jobs over logs and keyed tables."""
