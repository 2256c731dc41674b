"""Operators that prepare text corpora for training language models.

Every operator takes and returns Spark DataFrames.  Python code inside tasks works on whole Arrow
batches; what is trained on the driver is trained on samples whose bounds are parameters.
"""
