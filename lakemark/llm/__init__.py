"""Preparation of training text: archives, duplicates, quality, mixing and token output.

Each module holds one operator with its own interface; ``queries`` applies
them to a folder of source tables.  Nothing else in the library imports this
package.
"""
