"""Training-data operators: filtering, near-duplicates, tokens, mixing and search.

Every module holds one operator with its own general interface; ``queries``
applies each of them to the standard tables.
"""
