"""Readers and writers for vendor responses, exports, the raw store and published tables."""
