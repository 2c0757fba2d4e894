"""Streaming jobs over daily increment files."""
