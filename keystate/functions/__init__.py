"""Column-level codecs and helpers."""
