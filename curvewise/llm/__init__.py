"""Preparation of text corpora for language-model training, as operators on Spark DataFrames."""
