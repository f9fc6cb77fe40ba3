"""Operators that prepare a text corpus for training language models.

See ``corpus`` for how all operators handle edge-case rows. Nothing else in the library
depends on this subpackage.
"""
