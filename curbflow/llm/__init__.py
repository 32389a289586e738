"""Operators for preparing language-model training data: search, archives, extraction, packing,
tokenization, privacy, fingerprints, near duplicates, language and quality.

Every module holds one operator with a general interface and a job of ``(spark, data_dir)`` that
applies it to a whole table of a data folder.
"""
