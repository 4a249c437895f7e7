"""Readers for input tables, text files and databases, and storage for job output."""
