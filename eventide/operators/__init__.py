"""DataFrame operators: ordered scans, watermarks, windows, keyed state, lookups, merges, sketches, top-k, checks."""
