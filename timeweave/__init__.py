"""timeweave: reconcile the histories that several sources hold about the same people.

The library links identifiers across sources, translates codes through lookup tables,
clusters overlapping date ranges and nearby point events, keeps one record per cluster
by source trust and recency, and turns the result into checked inserts and updates with
an audit trail. Every operator is a DataFrame transformation built from Spark's own
joins, windows and aggregates, so the same code runs on a laptop and on a cluster.

Sub-packages:

- ``sources``: reading the source tables with declared schemas, extracts and lookups.
- ``functions``: Column builders (range tests, ranks, decision tables).
- ``operators``: clustering, survivorship, harmonisation, identity linking, change sets,
  data-quality checks.
- ``plans``: whole jobs composed from the operators and the reports built on them.
- ``sinks``: versioned upserts, quarantine tables and stage snapshots.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

from timeweave.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
