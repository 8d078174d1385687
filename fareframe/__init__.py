"""fareframe: a Spark-native build of a taxi-trip star schema.

The package turns raw trip files into a keyed, typed and decoded staged
relation, keeps the plausible trips, joins them to a zone dimension, derives
duration, speed and tip metrics, and publishes a fact and a dimension table.
Around that model it offers generic data-quality checks, source profiles,
deterministic hash samples, approximate summaries and streaming builds.

Layout:

* ``functions`` - column expressions (keys, decodes, casts, time arithmetic).
* ``sources``   - reading raw files and lookups, storing tables.
* ``operators`` - generic ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - the trip model and the jobs built from it.
* ``streaming`` - incremental builds over arriving files.
"""

__version__ = "0.1.0"
