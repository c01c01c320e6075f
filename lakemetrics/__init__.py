"""lakemetrics: a customer and sales data lake on Spark.

Three batch jobs and their building blocks, all written against the
DataFrame API so Catalyst plans them and the cluster runs them:

* ingest  - change capture of a mutable customer table into a year/month
            partitioned Parquet snapshot, with a run log and watermarks
            (:mod:`lakemetrics.plans.ingest`, :mod:`lakemetrics.streaming`);
* cleanse - typing, normalising and quality-gating raw customer months
            (:mod:`lakemetrics.plans.cleanse`);
* curate  - the customer 360 mart (lifetime measures, RFM scores, revenue
            ranks, preferred category) and the product metrics mart
            (:mod:`lakemetrics.plans.curate`, :mod:`lakemetrics.plans.reports`).

Column-level helpers live in :mod:`lakemetrics.functions`, reusable
DataFrame operators in :mod:`lakemetrics.operators`, and readers and
writers in :mod:`lakemetrics.sources`.
"""

__version__ = "0.1.0"
