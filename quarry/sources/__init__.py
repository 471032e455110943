"""Readers and writers for files, databases, stored tables and photo folders."""
