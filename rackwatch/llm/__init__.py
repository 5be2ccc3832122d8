"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation; ``queries`` applies them to a folder of
tables.
"""
