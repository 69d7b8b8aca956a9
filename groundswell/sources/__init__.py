"""I/O for tables, CSV exports, snapshots and the shared working folder."""
