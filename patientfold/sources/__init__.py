"""I/O for extracts, NDJSON, overwritten outputs, batch stores and scratch tables."""
