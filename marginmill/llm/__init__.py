"""Prepare text corpora for language model training: filter, deduplicate, mix, pack and shard.

Each module provides one DataFrame-to-DataFrame operator, and ``queries`` applies them to a directory of
tables. Nothing else in the library depends on this subpackage.
"""
