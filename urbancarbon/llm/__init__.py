"""Corpus operators for training data: extraction, filtering, de-duplication, mixing and tokenising."""
