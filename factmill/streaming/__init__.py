"""Structured Streaming jobs. Each job checkpoints to its output folder and resumes from there on restart."""
