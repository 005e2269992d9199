"""Prepare text for training language models: filter, deduplicate, scrub, encode and pack it.

Nothing else in the library depends on this package.
"""
