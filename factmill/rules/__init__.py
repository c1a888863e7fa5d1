"""Validate the extraction rules that users register in a table, and run all valid rules together."""
