"""Prepares text corpora for training language models: filter, deduplicate, score, tokenise and pack.

Every operator takes a DataFrame of documents with the columns `doc_id` (an integer) and `text`.
Nothing else in the library depends on this subpackage.
"""
