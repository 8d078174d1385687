"""The trip model and the jobs built on it.

Every job here has the signature ``job(spark, root)``: ``root`` is a folder
that holds the raw trip files (``yellow_tripdata*.parquet``) and the zone
lookup (``taxi_zone_lookup.parquet``). Jobs that store tables write under
:func:`fareframe.sources.storage.work_root`.
"""
