"""tillroll: retail invoice loading and reporting on Apache Spark.

Raw invoice lines are cleaned and validated with native Spark column
expressions, rejects are quarantined with stable ``Field:reason`` codes, and
the valid lines become a star schema (customers, products, transactions).
Reports, audits and KPIs are lazy DataFrame functions over those tables.

Sub-packages:

* ``functions``  - Column -> Column building blocks (clean-up, parsing, money).
* ``operators``  - DataFrame -> DataFrame steps (validation, numbering, star
  schema, reports, quality audits).
* ``sources``    - readers for CSV files, workbooks, landing folders,
  quarantine files and stored tables.
* ``sinks``      - writers for warehouse tables, quarantine CSV, JSON exports
  and the month-clustered fact layout.
* ``plans``      - whole jobs: full, incremental, restartable and per-folder
  loads, SQL reports, and the table-level entry points.
* ``streaming``  - Structured Streaming loads and running totals.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
