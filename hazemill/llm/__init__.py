"""Text corpus preparation for language-model training. Nothing else in hazemill depends on it."""
