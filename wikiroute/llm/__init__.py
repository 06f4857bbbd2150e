"""Operators that prepare large text and vector collections for training language models."""
