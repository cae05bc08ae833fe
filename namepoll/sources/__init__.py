"""Readers and writers for input tables, daily partitions, text lists and scratch tables."""
