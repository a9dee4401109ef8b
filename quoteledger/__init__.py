"""quoteledger: market snapshots in, a type-2 version history out, all as Spark jobs.

The library ingests landed feed pages and typed quote snapshots, validates and
enriches them, and maintains a Slowly Changing Dimension Type 2 history table
whose tracked columns are the price and the trend label.  Every step is a plain
``DataFrame -> DataFrame`` function so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"
