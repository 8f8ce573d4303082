"""Operators that turn a raw web corpus into training data: scoring, dedup, mixing, packing and vector search."""
