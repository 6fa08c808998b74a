"""Readers for visit tables, text files and CSV files with per-file headers."""
