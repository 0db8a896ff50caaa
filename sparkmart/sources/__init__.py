"""Readers and writers: landed tables, CSV files and text, the lake, the quarantine."""
