"""End-to-end jobs: each reads its input files, writes its tables and returns a summary."""
