"""Preparing text for training language models: cleaning, deduplicating, scoring, mixing and packing."""
