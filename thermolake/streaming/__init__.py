"""Structured Streaming jobs.

The ``job``, ``state`` and ``steps`` modules provide shared infrastructure, and the ``replay``
module runs a stored table through a job. The remaining modules group jobs by subject area.
"""
