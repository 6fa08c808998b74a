"""Plain Python reference implementations of the queries: slow, simple, and independent of the library code."""
