"""Readers and writers for catalog tables, dump files, report files and intermediate results."""
