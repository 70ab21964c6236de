"""End-to-end jobs that read input files or tables and write result tables."""
