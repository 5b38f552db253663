"""Preparing text and embeddings for training language models, as Spark jobs.

Each module holds one operator with a DataFrame interface and its ``run_...(spark, root)`` job
over stored tables.  ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
