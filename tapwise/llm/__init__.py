"""Operators that prepare text for training language models: de-duplication, mixing, tokens, quality."""
