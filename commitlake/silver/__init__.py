"""Silver layer: build and maintain a cleaned table with one row per push and commit."""
