"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents or pages. Python code in
these modules runs on Arrow batches inside Spark tasks; Spark partitions,
shuffles and stores the rows.
"""
