"""Readers and writers for source tables, delimited files, databases, warehouse tables and scratch space."""
