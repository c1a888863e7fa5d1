"""Inputs and outputs: declared table schemas, output tables, XML dictionaries and the raw JSON feed."""
