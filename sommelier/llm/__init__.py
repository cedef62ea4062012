"""Preparing text corpora for language-model training, as DataFrame operators."""
