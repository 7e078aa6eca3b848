"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to the tables of a folder with production parameters.
"""
