"""Readers and writers for typed tables, text, file directories, saved models and job output."""
