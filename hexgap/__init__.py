"""hexgap: taxi supply and demand on a hexagonal grid, as Spark DataFrame jobs.

The package reads landed trip records whose file schemas drift, normalises and
cleans them, attaches a resolution-8 grid cell to both trip ends, and compares
pickups (demand) with drop-offs (supply) per cell, weekday and hour. It then
scores, classifies and ranks cells, prices unmet demand, and adds spatial
context: road density from a street map, transit hub proximity and borough
label checks.

Layout:
- ``functions``: Column expressions (exact rounding, grid, geometry, formats).
- ``sources``: readers and writers of the raw tables and of written tables.
- ``operators``: pure ``DataFrame -> DataFrame`` transforms.
- ``plans``: jobs that read named tables from a folder and compose operators;
  each takes ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over landed trip files.
"""

__version__ = "0.4.0"
