"""Readers and writers: landed files, named tables and stored layers."""
