"""Cleaning, filtering and tokenising of text corpora for language-model training."""
