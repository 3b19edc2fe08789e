"""Preparing training text for language models: archives, fingerprints, language, duplicates,
benchmark leaks, chat templates, token counts and source mixtures, as Spark jobs.

Nothing outside this subpackage imports it.
"""
