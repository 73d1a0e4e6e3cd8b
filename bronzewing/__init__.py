"""bronzewing: turn monthly on-time flight extracts into an audited bronze table with Spark.

Sub-packages:

- ``functions``: column expressions (typing, calendar and holidays, scope tests)
- ``sources``: the landing log and the extract lines
- ``operators``: scope filter, derived columns, data-quality and delay reports
- ``plans``: the bronze build, its audit and incremental maintenance
- ``streaming``: continuous ingestion of landings
- ``jobs``: runnable jobs taking a session and a data folder
"""

__version__ = "0.1.0"
