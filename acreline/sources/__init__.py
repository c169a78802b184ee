"""Readers and writers: input tables, published folders, the fact store and the serving database."""
