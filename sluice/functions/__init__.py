"""Column expressions: batch names, descriptors, value checks, text rendering and lake paths."""
