"""Text preprocessing for language model training: filtering, deduplication, search, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise, words are delimited
by ASCII whitespace and null text is treated as empty. Text is never truncated, regardless of length.
"""

from emberlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
