"""Operators for preparing language-model training data from a document corpus."""
