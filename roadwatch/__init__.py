"""roadwatch: road-checkpoint traffic analytics on Apache Spark.

Roadside checkpoints read the plate of every passing vehicle and emit one
event per pass.  This package turns those passes -- landed as a table or
arriving on a message topic -- into traffic flow per checkpoint, distinct
vehicles and mean speed per road, watchlist sightings, located search
documents and serving-store exports.

Layout:

* ``sources``   -- readers and decoders for the four inputs (pass history,
  the raw pass topic, the checkpoint location file, the watchlist edit log).
* ``functions`` -- column expressions (event days, window labels, serving
  keys, JSON encoding, salted plate digests).
* ``operators`` -- DataFrame -> DataFrame building blocks (aggregates,
  sliding windows, lookups, watchlist matching, documents, merge rules).
* ``streaming`` -- Structured Streaming jobs with restart-safe keyed sinks.
* ``plans``     -- the named jobs, each a function of (spark, tables_dir).
"""

__version__ = "0.1.0"
