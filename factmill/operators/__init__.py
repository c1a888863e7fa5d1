"""The six extractors. Each turns an input row into one output row per match, with result columns appended."""
