"""Readers: raw line tables, folders of text files and table specs."""
