"""lakeprep: batch and streaming data preparation and sales analytics on Spark.

Every public function is either a ``Column -> Column`` expression builder
(``lakeprep.functions``), a ``DataFrame -> DataFrame`` operator
(``lakeprep.operators``), a connector (``lakeprep.sources``), a whole job over a
folder of tables (``lakeprep.plans``) or a Structured Streaming job
(``lakeprep.streaming``).  Nothing collects data rows to the driver.
"""

__version__ = "0.1.0"
