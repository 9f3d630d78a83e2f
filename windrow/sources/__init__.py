"""Readers and writers.  Parsers take a DataFrame of raw text so the same code
serves files, message topics and streams."""
