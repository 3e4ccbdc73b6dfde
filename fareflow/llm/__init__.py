"""Operators for preparing language-model training text: archives, duplicates, quality,
conversations, personal data, page extraction, decontamination, mixing and embeddings."""
