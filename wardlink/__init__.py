"""wardlink: census statistics joined to administrative boundaries, on Spark.

Operators for flattening pivot-style census reports, normalising Vietnamese
place names and titles, linking census rows to boundary polygons by names in
tiers from strict to loose, patching one region's polygons from a better
layer, reprojecting and measuring polygons, and publishing population, age,
household and density tables with the refined boundaries.
"""

__version__ = "0.1.0"
