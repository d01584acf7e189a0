"""Corpus operators for preparing training text: de-duplication, filtering,
scoring, tokenisation and archive records, each over a table of documents."""
