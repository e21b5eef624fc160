"""I/O layer: table definitions, the workspace, run listings and scratch storage."""
