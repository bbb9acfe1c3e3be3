"""Operators for preparing text corpora: tokenizing, matching, scoring and rewriting documents."""
