"""Text corpus preparation for LLM training: filtering, deduplication, mixing, tokenization and search."""

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
