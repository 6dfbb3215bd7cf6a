"""Order, customer and store-credit analytics for a laundry point of sale, on Spark.

Every operator takes DataFrames and returns a lazy DataFrame; nothing that grows with
the data is collected to the Spark driver.  Modules:

* ``sources``   -- table schemas, loading, ingest with quarantine, report writers.
* ``functions`` -- column builders: calendar keys, date ranges, ledger-time parsing,
                   money display, distributed ranking and exact medians.
* ``operators`` -- one module per business area (operations, billing, ledger, sales,
                   products, customers, rfm, cohorts, audit).
* ``plans``     -- whole reports composed from the operators, and path-based jobs.
* ``streaming`` -- change-feed jobs: current order state, live work queues and the
                   incremental credit allocation.
"""

__version__ = "0.1.0"
