"""Preparation of text corpora for language-model training: cleaning, dedup, encoding, output."""
