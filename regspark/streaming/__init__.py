"""Structured Streaming jobs over arriving registry lines, facts and load events."""
