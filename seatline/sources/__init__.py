"""Readers for landed tables and the loaders that append to the raw change log."""
