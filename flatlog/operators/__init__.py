"""DataFrame-to-DataFrame operators: routing, nested data, table steps,
declarative normalization and masking."""
