"""Preparing text for language-model training: quality, duplicates, secrets,
tokens, packing, and web archives.

Nothing else in the package imports this subpackage.
"""
