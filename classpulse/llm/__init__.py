"""Preparation of text corpora for language-model training: deduplication,
quality, decontamination, packing, licence notices and web archives."""
