"""Preparing text corpora for language-model training: scoring, deduplication,
decontamination, sharding and tokenization of document tables."""
