"""Preparing training text: finding copies, cleaning, judging, encoding and packing documents.

Each module is one operator on DataFrames; ``jobs`` applies them to a tables folder.
"""
