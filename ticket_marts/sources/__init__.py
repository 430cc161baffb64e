"""Readers and writers for CSV files, workbooks, survey responses and relational databases."""
