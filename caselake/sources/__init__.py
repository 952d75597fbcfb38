"""Readers for raw input files, and read/write access to stored tables."""
