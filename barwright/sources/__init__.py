"""Readers and writers for input tables, stored tables, the snapshot file and exports."""
