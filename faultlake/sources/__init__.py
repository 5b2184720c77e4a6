"""Readers for stored bronze tables and for delivered equipment lists, sensor maps and logs."""
