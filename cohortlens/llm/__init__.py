"""Operations of a training-data pipeline: tokenizing, packing, deduplication,
sharding, nearest neighbours, chat formatting and quality selection."""
