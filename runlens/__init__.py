"""runlens: Spark jobs for workflow-automation run analytics, failure diagnosis,
audit logs, and subscription, usage and access reporting.

Every public operator is a function from DataFrames to a DataFrame and answers
for all tenants in one job. Sub-packages:

* ``sources``   declared table schemas, readers, writers and table maintenance
* ``functions`` reusable column expressions (status rules, rounding, JSON rules)
* ``operators`` the analytics, failure, audit, billing and access operators
* ``plans``     end-to-end jobs that read a table folder, run operators with
                fixed parameters, write their sinks and return the result
* ``streaming`` Structured Streaming forms of the polled computations
"""

__version__ = "0.1.0"
