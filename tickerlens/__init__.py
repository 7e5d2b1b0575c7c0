"""tickerlens: company news and portfolio holdings turned into per-ticker signals on Spark.

The library is organised by role:

* ``sources``   - reading input tables, decoding landed API replies, fetching news,
                  and writing stage tables.
* ``functions`` - ``Column -> Column`` building blocks: text normalisation, number
                  parsing, exact means, rule chains and generated text.
* ``operators`` - ``DataFrame -> DataFrame`` transforms: deduplication, scoring,
                  digests, roll-ups and joins.
* ``plans``     - jobs over a folder of input tables, one function per report or
                  stage, each taking ``(spark, data_dir, ...)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming jobs that keep stage tables current.
"""

__version__ = "0.1.0"
