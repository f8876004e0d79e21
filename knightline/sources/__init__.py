"""Readers and writers: tables, archive text files, the game store, documents."""
