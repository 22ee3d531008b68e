"""Readers and parsers: Parquet star tables, raw export lines, the generated calendar."""
