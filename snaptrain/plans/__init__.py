"""Batch jobs: each reads a workspace, applies operators and commits its results."""
