"""Operators for preparing training corpora: deduplication, tokenization, screening, search, packing, archives."""
