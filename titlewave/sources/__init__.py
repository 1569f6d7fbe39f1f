"""Readers and writers for catalogs, feeds, stored state and subscriber lists."""
