"""Readers of the input logs and writers of record folders."""
