"""Preparing text corpora for language-model training: quality, duplicates, privacy, mixing and encoding.

Each module holds one operator with its own general interface; ``queries``
applies the operators to the named tables of a folder. Nothing outside this
subpackage depends on it.
"""
