"""Readers and writers for raw exports, dataset editions and incrementally updated tables."""
