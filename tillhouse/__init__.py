"""A retail data warehouse and statistical analysis library built on Spark.

``sources``, ``functions`` and ``operators`` are the building blocks. ``warehouse``, ``study``,
``reports`` and ``streaming`` define the jobs, and ``plans`` chains them into end-to-end pipelines.
"""

__version__ = "0.1.0"
