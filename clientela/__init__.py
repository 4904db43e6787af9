"""clientela: customer-portfolio analytics on Spark.

Monthly customer snapshots arrive as workbooks; this library consolidates them,
profiles and cleans them, segments customers by age and wealth, reports product
holdings and cohorts, follows the customer-master change feed and trains the
young-customer investment propensity models.  Every operator is a Spark
DataFrame transformation; the ``plans`` package composes them into jobs.
"""

__version__ = "0.1.0"
