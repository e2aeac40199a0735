"""Operators for preparing training text: filtering, labelling, deduplicating,
mixing and packing documents.  ``jobs`` applies each one to a tables folder."""
