"""DataFrame-to-DataFrame transformations.

Unless an operator documents otherwise, *readings* have the non-null columns ``seq`` (a unique
sequence number in arrival order), ``id``, ``epoch_s`` and a finite ``temperature``.
"""
