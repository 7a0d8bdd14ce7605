"""Column expressions: epoch-millisecond time, strict wall-clock parsing, text rendering, ids and maps."""
