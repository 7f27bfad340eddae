"""Row-level column expressions that depend only on values in the current row."""
