"""Readers and writers: corpus blocks, nested JSON corpora, dictionaries, message folders."""
