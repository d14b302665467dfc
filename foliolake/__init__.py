"""foliolake: a Spark-native portfolio warehouse and risk engine.

Raw price, trade, order and asset feeds go in; a checked, cleaned star schema,
daily average-cost holdings valued at the latest known price, and portfolio risk
figures come out.  Every step is a DataFrame transformation, so the same code runs
on a laptop session and on a cluster.

Layout:

* ``sources``   - declared schemas, feed readers, warehouse table storage.
* ``functions`` - column expressions and small distributed helpers
                  (strict date parsing, exact quantiles, dense positions, keys).
* ``operators`` - the DataFrame -> DataFrame building blocks (cleaning, quality
                  rules, dimensions, facts, positions, risk, reports, orders).
* ``plans``     - the wired warehouse model and end-to-end batch jobs
                  (star schema build, refresh, incremental merges, SQL).
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
