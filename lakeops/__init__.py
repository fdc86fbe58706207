"""lakeops: Spark jobs for the routine data work of a cloud analytics workspace.

Families of jobs, all written as DataFrame / Spark SQL / Structured Streaming plans:

* request-log costing and analytics (``lakeops.plans.requests``)
* directory users and license enrichment (``lakeops.plans.directory``)
* saved API inventories: resources, pipelines, triggers, runs (``lakeops.plans.inventory``)
* column encryption (``lakeops.plans.crypto``)
* landing-folder files, checksums, copies and streams (``lakeops.plans.files``)
* table upkeep and shared tables (``lakeops.plans.tables``)

Every job takes DataFrames (``lakeops.operators``) or a ``SparkSession`` and a folder of
Parquet tables (``lakeops.plans``) and returns a DataFrame.
"""

__version__ = "0.1.0"
