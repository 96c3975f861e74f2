"""Preparation of training text: clean, deduplicate, mix, shard, tokenize and pack documents."""
