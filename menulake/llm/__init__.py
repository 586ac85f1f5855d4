"""Operations for preparing language-model training data: extraction, filtering, deduplication, packing."""
