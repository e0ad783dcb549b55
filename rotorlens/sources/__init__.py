"""Readers and writers for stored tables, message logs, feeds and scratch folders."""
