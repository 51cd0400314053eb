"""Operations on text corpora: fingerprints, filters, tokens, mixing and near-copy search."""
