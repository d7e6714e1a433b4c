"""End-to-end jobs: each function takes (spark, base folder of topic tables)."""
