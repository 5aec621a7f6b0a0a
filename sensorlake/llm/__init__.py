"""Corpus preparation operators: de-duplication, filtering, extraction, token counts and mixing."""
