"""End-to-end jobs: each reads stored tables from a root folder and returns a DataFrame."""
