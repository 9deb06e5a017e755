"""Corpus preparation for language-model training: cleaning, scanning, mixing and encoding.

Every operator takes documents with an integer ``doc_id`` column and a ``text`` column. Null text is
treated as an empty string. Other columns are ignored, regardless of name, unless the operator
documents otherwise.
"""

from aerostrata.session import register_module_by_value

register_module_by_value(__name__)
