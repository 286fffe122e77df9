"""vitrine: customer and order data products on Spark.

Ingests landed customer and order rows into deduplicated, partitioned tables,
publishes the by-state and active-customer products, answers the consumer,
serving and governance queries run on them, and checks every step.
"""

__version__ = "0.1.0"
