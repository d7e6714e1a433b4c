"""Topic readers and writers, and folder tables (versions, upserts)."""
