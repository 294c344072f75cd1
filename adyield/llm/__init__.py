"""Preparing text corpora for language-model training: operators over tables of documents."""
