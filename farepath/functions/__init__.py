"""Column-level expressions: distances, lenient parsing, local time, text rendering."""
