"""Readers and writers: landed tables, text log files and report files."""
