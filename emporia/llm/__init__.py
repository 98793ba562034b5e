"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents, pages or
conversations: near duplicates, language identification, language-model
scores, license notices, benchmark contamination, text fingerprints, quality,
host reputation, personal data, source mixing, the main text of pages,
collocations and shared openings of conversations. ``queries`` applies them to
stored tables.
"""
