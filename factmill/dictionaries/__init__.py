"""Entity dictionaries: matching entries against text, applying edits, and maintenance reports."""
