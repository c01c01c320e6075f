"""The lake's jobs (ingest, cleanse, curate), their reports, and ready-made
queries over a lake folder (:mod:`lakemetrics.plans.catalog`)."""
