"""Read input tables and source files, and write job outputs."""
