"""Training-data preparation over whole text corpora.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a data folder.
"""
