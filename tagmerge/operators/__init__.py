"""DataFrame operators: keyed merges, change logs, lookups and table shape."""
