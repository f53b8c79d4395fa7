"""Structured Streaming jobs: per-loan latest rows, validation with quarantine, live rollups and scoring."""
