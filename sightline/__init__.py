"""sightline: video search, enrichment and ranking jobs on Spark.

The library turns landed keyword-search pages, metadata responses, comment
pages and thumbnail downloads into tidy tables with lineage, and ranks the
videos they describe.  Every job is a lazy DataFrame plan: readers live in
``sightline.sources``, column-level rules in ``sightline.functions``,
reusable relational building blocks in ``sightline.operators``, whole jobs
in ``sightline.plans`` and their continuous forms in ``sightline.streaming``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
