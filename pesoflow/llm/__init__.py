"""Operators that prepare a large text corpus for training language models.

Modules:
  token_counts      token lengths of documents
  packing           fixed-length token sequences with little padding
  token_files       flat token-id files with document offsets
  toxicity          deobfuscation of disguised words and a toxicity score
  vectors           near-duplicate embedding vectors
  decontamination   documents that hold benchmark questions
  line_templates    lines whose template recurs across documents
  warc              web archive records, written and read back in byte ranges
  near_duplicates   documents that are nearly the same text
  passages          long passages that several documents share
"""
