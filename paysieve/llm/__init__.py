"""Text corpus preparation for language-model training: filtering, deduplication, scoring and tokenisation.

Unless documented otherwise, operators take a DataFrame and return its rows with additional columns. An added
column replaces any input column of the same name; all other columns pass through unchanged.
"""
