"""Whole jobs: each reads the bronze tables from a folder and returns or writes a result."""
