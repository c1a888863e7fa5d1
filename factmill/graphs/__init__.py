"""Corpus-wide named entity graphs and traversals of sentence dependency graphs."""
