"""Query-level jobs: each reads whole feeds from a folder and returns a DataFrame."""
