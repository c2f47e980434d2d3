"""Preparation of text corpora for language-model training.

Each module is one operator over DataFrames of documents, pages or
conversations; ``reports`` holds the jobs that apply them to a folder of tables.
"""
