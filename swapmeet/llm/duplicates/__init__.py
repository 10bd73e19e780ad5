"""Corpus deduplication: removes duplicate chunks of lines and near-duplicate documents."""
