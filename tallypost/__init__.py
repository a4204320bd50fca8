"""Message analytics and data quality on Apache Spark.

Subpackages, in dependency order:

``functions``  column expressions
``operators``  generic DataFrame transformations
``sources``    schemas, landing zone files, stored tables and the catalog
``quality``    data quality checks and the suite runner
``plans``      messaging models and reports, as DataFrame transformations
``jobs``       batch jobs that maintain stored tables
``streaming``  streaming jobs that maintain the same tables
``queries``    predefined queries over a directory of tables
"""

__version__ = "0.1.0"
