"""Preparing text corpora for language-model training: filters, duplicate
detection, extraction, tokenisation and chat formatting as Spark jobs."""
