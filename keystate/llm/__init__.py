"""Preparation of large text corpora: cleaning, duplicates, safety, tokens and mixing."""
