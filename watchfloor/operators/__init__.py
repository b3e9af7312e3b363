"""DataFrame-to-DataFrame transformations that take no storage paths and own no persistent tables."""
