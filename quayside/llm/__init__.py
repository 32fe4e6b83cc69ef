"""Text corpus preprocessing for language model training.

Document tables have an integer ``doc_id`` and a ``text`` column. Fitted models are small objects
whose methods return column expressions, so applying one never shuffles the text or causes
column name collisions. Nothing else in Quayside depends on this package.
"""
