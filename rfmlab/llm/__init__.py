"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and a thin job
``job(spark, folder_of_tables)`` that applies it to a whole table.
"""
