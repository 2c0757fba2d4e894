"""Readers and writers: tables, JSON files, CSV, serving datasets, versions."""
