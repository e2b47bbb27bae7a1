"""tessera: point-in-polygon geocoding of occurrence records on Spark.

The package matches latitude/longitude records to the polygons that contain
them, joins the matches back to the records, counts them by polygon
attribute, and prepares the polygon layers themselves (hexagon grids cut at
the dateline, geodesic buffers around country centroids and institutions).
Everything is expressed with the DataFrame API; no geometry library is used.

Sub-packages:

* ``functions`` - column expressions: coordinates, geometry, geodesy, JSON.
* ``operators`` - DataFrame-to-DataFrame operators: spatial join, join-back,
  row numbering, staging.
* ``sources`` - table scans, shapefile and tab-separated input and output.
* ``plans`` - the end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs over the occurrence change feed.
"""

__version__ = "0.1.0"
