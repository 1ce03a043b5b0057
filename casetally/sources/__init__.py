"""Read input tables and raw files, and manage stored tables."""
