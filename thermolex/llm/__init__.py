"""Preparation of text corpora for language-model training: tokenising, duplicate
removal, filtering, nearest neighbours, packing and chat formatting."""
