"""Sales analytics for a field-sales business, built on Spark DataFrames.

Reps (accounts) own shops (clients); shops buy through invoices, one product
line each.  The package turns the raw tables into leaderboards, period
reports, dashboards and data-quality findings, and applies batches of change
requests (new shops, accounts, invoices, transfers, deletions) as Spark jobs.

Layout:

* ``sources``   - table schemas, typed loading, report store and exports
* ``functions`` - column expressions shared by the jobs
* ``operators`` - DataFrame-to-DataFrame operators, grouped by subject
* ``plans``     - runnable jobs: load the tables under a folder, run operators
* ``streaming`` - Structured Streaming versions of the continuous jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
