"""Warehouse models: sales lines, their typed staging view, marts and data tests."""
