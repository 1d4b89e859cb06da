"""Operators that turn raw web text into training data: quality, de-duplication, tokens and shards."""
