"""Text corpus preparation for language-model training: filter, deduplicate, mix, tokenize, pack."""

from yearahead.session import register_pickle_by_value

register_pickle_by_value(__name__)
