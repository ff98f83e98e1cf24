"""Storage locations, readers and writers."""
