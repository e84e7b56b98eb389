"""Table-level operators over many routes at once."""
