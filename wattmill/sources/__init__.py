"""Readers and writers for tables, stores, reports and scratch data."""
