"""Model search and spatial binning."""

import numpy as np
from pyspark.sql import functions as F
from terrace.operators.spatial import hex_cell_counts
from terrace.plans import telematics as TM
from terrace.sources.tables import read_source


def test_hex_cells_cover_every_valid_point(spark, tiny_dir):
    silver = TM.silver_telematics(read_source(spark, tiny_dir, "telematics_records"))
    cells = hex_cell_counts(silver, "longitude", "latitude", 461.0)
    valid = silver.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).count()
    assert cells.agg(F.sum("n_points")).first()[0] == valid
    assert cells.select("cell_id").distinct().count() == cells.count()
    # A cell's centre falls in that same cell.
    centre = cells.select(F.col("center_longitude").alias("longitude"), F.col("center_latitude").alias("latitude"), "cell_id")
    again = hex_cell_counts(centre, "longitude", "latitude", 461.0).select("cell_id")
    assert again.subtract(cells.select("cell_id")).count() == 0
