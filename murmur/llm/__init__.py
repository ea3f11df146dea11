"""Operators that prepare large text corpora for training language models.

Each module holds one operator with its own interface; :mod:`murmur.llm.jobs` applies
them to the tables of a data folder. Text is processed whole: numpy and Arrow work
inside tasks, Spark splits, shuffles and stores the rows.
"""
