"""tteflow: cohort selection and time-to-event analysis as Spark DataFrame jobs.

The package turns registry, admission and pharmacy extracts into a study
cohort, endpoints, descriptive tables, survival curves and regression
models.  Every operator takes and returns Spark DataFrames; heavy work runs
on executors and only small reduced rows (model sums, test statistics)
reach the driver.

Layout:

* ``sources``   - typed readers for the extracts, CSV hand-over files.
* ``functions`` - column expressions (code sets, recodes, clinical scores)
                  and distribution tails.
* ``operators`` - general operators: linkage, windows, episodes,
                  descriptive statistics, curves and models.
* ``plans``     - the study pipelines built from the operators.
* ``streaming`` - incremental versions of the endpoint and exposure jobs.
"""

__version__ = "0.1.0"
