"""Readers, parsers and writers for tables, text formats and saved state."""
