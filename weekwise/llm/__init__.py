"""Preparing text corpora for language-model training: duplicates, languages, licences, secrets, mixing, search and tokens."""
