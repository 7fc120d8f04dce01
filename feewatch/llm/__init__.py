"""Preparing text corpora for language-model training.

Filters for urls, toxicity and quality, removal of repeated lines and near copies, benchmark
decontamination, token counts, token files and sequence packing.  Each operator takes and returns
DataFrames; ``queries`` applies them to the tables of a folder.  Nothing else in the library
imports this package.
"""
