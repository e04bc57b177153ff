"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface, and the
function of (spark, base_dir) that applies it to a whole table.
"""
