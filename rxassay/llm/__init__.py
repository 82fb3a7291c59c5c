"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

This subpackage builds on the library's shared helpers, and nothing else in the library depends on it.
"""
