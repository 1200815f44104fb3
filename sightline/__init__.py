"""sightline: rank the items detected most often per location, counting each detection once.

Subpackages:

* ``sources``: checked Parquet scans, the result sink, seeded generators;
* ``functions``: column expressions (orderings, hashing, time bins, names);
* ``operators``: composable DataFrame transformations (dedup, counts, joins, ranks, reports);
* ``plans``: reports and jobs over a data folder, with their command lines;
* ``streaming``: the batch feed as a stream and the stateful per-batch folds.
"""

__version__ = "0.1.0"
