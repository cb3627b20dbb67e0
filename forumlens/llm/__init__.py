"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrame to DataFrame with its
own parameters, and next to it the dataset job that applies it to the tables of
a data folder.
"""
