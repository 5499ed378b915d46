"""Preparation of text and embedding corpora for training language models."""
