"""Readers for tables, directory trees, byte ranges and raw listings."""
