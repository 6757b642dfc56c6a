"""I/O for input tables, ZIP archives, CSV snapshots, stored layers and scratch space."""
