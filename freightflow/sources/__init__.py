"""Readers and writers for input tables, dataset folders, stored tables, reports and scratch space."""
