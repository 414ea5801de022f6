"""Batch entry points. Each job takes a session and paths, writes its outputs and is safe to rerun."""
