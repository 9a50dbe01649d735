"""Operations on text corpora for training language models: filter, deduplicate, extract, tokenize, pack."""
