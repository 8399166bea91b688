"""Operators that prepare web text for training language models.

Each module holds one operator with its own general interface and a function of
``(spark, data_dir)`` that applies it to a whole table.  Nothing outside this
package imports it.
"""
