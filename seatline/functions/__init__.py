"""Column-level helpers: each returns a Spark ``Column`` built from built-in functions."""
