"""stormgrid: tropical-cyclone wind-risk analytics on Spark.

The package turns ensemble forecast tracks into a sparse per-cell wind series
and joins that series to exposure and country data.  Every operator is a plain
function from DataFrames to a DataFrame, so Catalyst sees one declarative plan.

Layout:

* ``functions``  column expressions (grid ids, geodesy, codes, time)
* ``sources``    table readers, raster and cell-code sources, sinks
* ``operators``  tracks, wind, regions, rasters, views, risk summaries, quality
* ``plans``      whole jobs: forecast run, cell preparation, covers, publishing
* ``streaming``  incremental jobs over landed runs and stored series
"""

__version__ = "0.1.0"
