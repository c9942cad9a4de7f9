"""Urban heat island analytics on Spark.

The library turns satellite land-surface statistics (land surface temperature
and vegetation index composites per study area) and built-up surface rasters
into a monthly, zoned record per area and the summaries built on it: seasonal
and yearly means, heat-island indices, hottest months, regressions, pixel
classifications and report tables.

Everything is a lazy ``DataFrame -> DataFrame`` function, so one Spark job
handles one area or hundreds of thousands of them; jobs that persist tables
write them under the session's shared checkpoint folder or a folder the caller
names.
"""

__version__ = "0.1.0"
