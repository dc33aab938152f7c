"""DataFrame -> DataFrame building blocks.

Every operator takes and returns DataFrames and works the same on a static
table and on one micro-batch of a stream.
"""
