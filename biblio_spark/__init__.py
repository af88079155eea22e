"""Spark jobs for bibliographic metadata dumps.

The package reads JSON-lines publication records (one record per line of the
members of ZIP archives), sets broken lines aside with a status, and turns the
usable records into typed article, subject, contributor and affiliation
tables. On top of those it offers language resolution, topic linking with a
review queue, data-quality reports and language detection, all expressed as
DataFrame transformations that Spark plans and distributes.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
