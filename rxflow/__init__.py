"""rxflow: Spark DataFrame jobs for a medicine wholesaler's data.

The package turns the wholesaler's tables (catalog, stock, lots, accounts,
purchase orders, invoices) and its raw API request log into reports,
data-quality checks and sequential business effects (order admission with
first-expiry-first-out lot picking, invoice settlement, loyalty points,
inventory and catalog maintenance), all expressed as Spark DataFrame plans
that run over whole tables or streams.

Layout:

* ``rxflow.sources``   typed table reads, request-log parsing, snapshots, export.
* ``rxflow.functions`` column expressions shared by the operators.
* ``rxflow.operators`` DataFrame-in, DataFrame-out business operators.
* ``rxflow.plans``     multi-step jobs: sequential admission rounds, replays,
  and the per-query job entry points in ``rxflow.plans.jobs``.
* ``rxflow.streaming`` Structured Streaming versions of the request flows.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
