"""Preparation of text corpora for language-model training.

Each module holds one operation as a function over DataFrames; ``queries``
applies them to the tables of a data folder.
"""
