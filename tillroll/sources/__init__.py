"""Readers and writers for the line tables and their interchange formats."""
