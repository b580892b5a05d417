"""Triggered streaming jobs: each run processes the available data, checkpoints its progress and stops."""
