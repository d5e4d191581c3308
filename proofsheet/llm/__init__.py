"""Preparation of text corpora for language-model training.

Each module holds one operator as DataFrame functions: language
identification, near-duplicate groups, removal of repeated passages, benchmark
decontamination, quality rules and classifier, chat formatting, web archives,
URL filtering, mixing of sources, fill-in-middle texts, and near-duplicate
groups and short codes of vectors. :mod:`proofsheet.llm.jobs` applies them to
the tables of a data folder.
"""

from proofsheet.shipping import ship_by_value

ship_by_value(__name__)
