"""Preparing text corpora for language-model training: filters, deduplication, packing, search and sharding."""
