"""Preparation of text corpora for language-model training.

Each module holds one operator on a documents table (doc_id, text, lang,
source): quality rules, a quality classifier, line and near-duplicate removal,
personal data, mixing of sources, token counts, sharding, packing, and
nearest-neighbour search on embeddings. :mod:`clinlake.llm.jobs` applies them
to a folder of tables.
"""
