"""Preparing text corpora for training language models: cleaning, de-duplication, mixing, sharding, tokens."""
