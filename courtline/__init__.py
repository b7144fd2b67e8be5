"""courtline: basketball game analytics on Spark.

Turns scraped team box scores, player box scores, betting lines, player
ratings and league averages into graded team-game tables, rolling form
features and total-score models, as lazy DataFrame plans that scale with
the number of seasons and leagues.

Layout:

* ``functions``  -- column expressions (parsing, cleaning, ids, formulas)
* ``sources``    -- declared-schema readers, page extraction, table writers
* ``operators``  -- reusable DataFrame -> DataFrame steps (dedupe, joins,
  top-k, rolling windows, reshaping, statistics)
* ``plans``      -- the jobs a data team runs, each ``(spark, root)``
* ``streaming``  -- incremental versions of ingest and maintenance jobs
"""

__version__ = "0.1.0"
