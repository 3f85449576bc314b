"""DataFrame operators, grouped by task."""
