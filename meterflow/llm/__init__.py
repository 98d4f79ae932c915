"""Operators that prepare large text corpora: language, duplicates, private data,
toxicity, mixing, URL rules and archives. Nothing else in the library imports them."""
