"""Streaming jobs. Each takes input and output paths, checkpoints under ``state_path`` and resumes from there."""
