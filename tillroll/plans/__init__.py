"""End-to-end jobs: each reads a table folder and returns a result DataFrame."""
