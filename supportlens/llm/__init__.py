"""Preparation of text corpora for language-model training: filters, near duplicates, tokens and scores.

Every job takes a DataFrame of documents (`doc_id`, `text`) or vectors and
returns a DataFrame; `queries` applies the jobs to a folder of tables.
"""
