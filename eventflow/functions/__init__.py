"""Column expressions: splitting, parsing, rendering and decoding."""
