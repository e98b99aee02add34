"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame functions with a general interface, and the
job that applies it to the tables below one folder.  Texts are always read whole; work
inside tasks is vectorised over Arrow batches.
"""
