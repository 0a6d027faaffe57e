"""Column-level utilities: strict JSON parsing, time functions and schema helpers."""
