"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to the tables of a folder:
secret scanning, repeated passages, exact and near duplicates, benchmark contamination, toxicity,
language identification, mixing to target weights, chat formatting, main-text extraction, prefix tries
of conversations, language-model scores and dataset manifests.
"""
