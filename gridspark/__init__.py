"""gridspark: grid-load and weather analytics as composable Spark DataFrame jobs.

Every operator is a ``DataFrame -> DataFrame`` function that works on many
series (sites, grid entities, accounts) at once.  Jobs in ``gridspark.plans``
read the landed tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
