"""stratum: layered (bronze, silver, gold) tables from a paged JSON directory source, on Spark.

The package turns the raw responses of a paged listing service into checked, layered tables:

* ``sources``   reading inputs, planning and landing pages, parsing page bodies, and versioned tables
* ``functions`` column expressions used by the cleansing and the checks
* ``operators`` DataFrame-in, DataFrame-out transformations (cleansing, summaries, quality rules,
                change-feed handling, sketches, clustering, classification)
* ``plans``     the layer jobs (bronze, silver, gold), the scheduled refresh and its resumable form
* ``streaming`` Structured Streaming versions of the raw append, the listing upsert and the counts
* ``jobs``      one ``(spark, data_dir)`` entry point per named job over a folder of input tables

Nothing runs on import; the caller owns the Spark session.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
