"""Operators that prepare text corpora and chat logs for language-model training."""
