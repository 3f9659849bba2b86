"""I/O for input tables, versioned outputs, CSV, JSON caches and lookup services."""
