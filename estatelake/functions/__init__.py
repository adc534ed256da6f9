"""Column-level building blocks: lenient parsing, area keys, calendar and metrics."""
