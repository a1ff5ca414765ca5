"""Operators for preparing text corpora: archiving, filtering, de-duplicating,
mixing, scoring and encoding documents."""
