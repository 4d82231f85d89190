"""Patient-record lakehouse jobs for Apache Spark.

Batch files and streaming messages are ingested into a raw layer (Bronze), cleaned and deduplicated
to the latest record per patient (Silver), and aggregated (Gold). Data quality checks, reports,
privacy and lineage audits, ML models and streaming monitors run on those layers.
"""
