"""Annotate raw text with sentences, tokens, lemmas, entity tags and dependency edges, and store the annotations."""
