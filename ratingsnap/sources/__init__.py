"""Warehouse readers and storage for tables and report files."""
