"""DuckDB SQL stating what the core trip and gap queries return.

Each constant is a complete query over views named after the tables
(``yellow_trips``, ``yellow_trips_jan``, ``zone_lookup``). The tests run it
in DuckDB over the same Parquet files and compare with the Spark jobs.
Rounded rates use integer arithmetic: for n >= 0 and d > 0,
round(n / d, k) = (2 * n * 10^k + d) // (2 * d) / 10^k.
"""

from hexgap.config import LANDING_PARTITION, TRIP_COLUMNS

NORMALIZED_TRIPS_SQL = """
SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
       store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee AS airport_fee, year, month
FROM yellow_trips
UNION ALL
SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE),
       store_and_fwd_flag, CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, year, month
FROM yellow_trips_jan
"""

CLEAN_TRIPS_SQL = f"""
SELECT * FROM ({NORMALIZED_TRIPS_SQL}) n
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND (epoch_us(tpep_dropoff_datetime) // 1000000) - (epoch_us(tpep_pickup_datetime) // 1000000) <= 10800
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)
  AND passenger_count >= 1 AND passenger_count < 9 AND NOT isnan(passenger_count)
  AND trip_distance BETWEEN 0.1 AND 100
  AND fare_amount BETWEEN 2.5 AND 500
  AND total_amount BETWEEN 2.5 AND 500
"""

ENRICHED_TRIPS_SQL = f"""
SELECT c.* EXCLUDE (year, month), pu.h3_res8 AS h3_pickup_res8, dz.h3_res8 AS h3_dropoff_res8,
       CAST(isodow(c.tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(c.tpep_pickup_datetime) AS INTEGER) AS hour_of_day
FROM ({CLEAN_TRIPS_SQL}) c
JOIN zone_lookup pu ON pu.location_id = c.PULocationID
JOIN zone_lookup dz ON dz.location_id = c.DOLocationID
"""

CLEANING_FUNNEL_SQL = f"""
WITH n AS (
  SELECT (SELECT count(*) FROM ({NORMALIZED_TRIPS_SQL})) AS raw_rows,
         (SELECT count(*) FROM ({CLEAN_TRIPS_SQL})) AS cleaned_rows,
         (SELECT count(*) FROM ({ENRICHED_TRIPS_SQL})) AS enriched_rows
)
SELECT raw_rows, cleaned_rows, enriched_rows, cleaned_rows - enriched_rows AS unmapped_rows,
       CASE WHEN raw_rows > 0 THEN 100.0 * (raw_rows - cleaned_rows) / raw_rows ELSE 0 END AS dropped_pct
FROM n
"""

DEMAND_BY_BUCKET_SQL = f"""
SELECT h3_pickup_res8 AS h3_cell, day_of_week, hour_of_day, count(*) AS demand_trips,
       ((2 * sum(CAST(round(fare_amount * 1000000) AS HUGEINT)) * 100 + count(*) * 1000000) // (2 * count(*) * 1000000)) / 100.0 AS avg_fare,
       ((2 * sum(CAST(round(trip_distance * 1000000) AS HUGEINT)) * 100 + count(*) * 1000000) // (2 * count(*) * 1000000)) / 100.0 AS avg_distance
FROM ({ENRICHED_TRIPS_SQL})
GROUP BY ALL
"""

SUPPLY_BY_BUCKET_SQL = f"""
SELECT h3_dropoff_res8 AS h3_cell, day_of_week, hour_of_day, count(*) AS supply_trips
FROM ({ENRICHED_TRIPS_SQL})
GROUP BY ALL
"""

BUCKET_GAP_SQL = f"""
SELECT h3_cell, day_of_week, hour_of_day, d AS demand_trips, s AS supply_trips, s - d AS supply_demand_gap,
       CASE WHEN d > 0 THEN s / d END AS bucket_supply_demand_ratio,
       CASE WHEN d > 0 THEN greatest(0, least(1, (d - s) / d)) END AS bucket_unmet_demand_rate
FROM (
  SELECT coalesce(dm.h3_cell, sp.h3_cell) AS h3_cell, coalesce(dm.day_of_week, sp.day_of_week) AS day_of_week,
         coalesce(dm.hour_of_day, sp.hour_of_day) AS hour_of_day,
         CAST(coalesce(dm.demand_trips, 0) AS BIGINT) AS d, CAST(coalesce(sp.supply_trips, 0) AS BIGINT) AS s
  FROM ({DEMAND_BY_BUCKET_SQL}) dm
  FULL OUTER JOIN ({SUPPLY_BY_BUCKET_SQL}) sp USING (h3_cell, day_of_week, hour_of_day)
)
"""

GAP_CELLS_SQL = f"""
WITH t AS (
  SELECT h3_cell, CAST(sum(demand_trips) AS BIGINT) AS d, CAST(sum(supply_trips) AS BIGINT) AS s,
         count(*) AS active_time_buckets, count(*) FILTER (WHERE supply_trips < demand_trips) AS undersupplied_buckets
  FROM ({BUCKET_GAP_SQL}) GROUP BY h3_cell HAVING sum(demand_trips) >= 500
), r AS (
  SELECT *, ((2 * CAST(s AS HUGEINT) * 10000 + d) // (2 * d)) / 10000.0 AS supply_demand_ratio,
         CASE WHEN s >= d THEN 0.0 ELSE ((2 * CAST(d - s AS HUGEINT) * 10000 + d) // (2 * d)) / 10000.0 END AS unmet_demand_rate,
         CASE WHEN s > d THEN ((2 * CAST(s - d AS HUGEINT) * 10000 + d) // (2 * d)) / 10000.0 ELSE 0.0 END AS oversupply_ratio,
         ((2 * CAST(undersupplied_buckets AS HUGEINT) * 10000 + active_time_buckets) // (2 * active_time_buckets)) / 10000.0 AS undersupply_frequency
  FROM t
)
SELECT h3_cell, d AS total_demand_trips, s AS total_supply_trips, supply_demand_ratio, unmet_demand_rate, oversupply_ratio,
       undersupply_frequency, active_time_buckets, undersupplied_buckets,
       CASE WHEN supply_demand_ratio < 0.9 THEN 'UNDERSUPPLIED' WHEN supply_demand_ratio > 1.1 THEN 'OVERSUPPLIED' ELSE 'BALANCED' END AS zone_status,
       CAST(rank() OVER (ORDER BY unmet_demand_rate DESC, d DESC) AS INTEGER) AS gap_rank
FROM r
"""

GAP_CELLS_NAMED_SQL = f"""
SELECT g.h3_cell, z.zone_name, z.borough, g.total_demand_trips, g.total_supply_trips, g.supply_demand_ratio,
       g.unmet_demand_rate, g.oversupply_ratio, g.zone_status, g.undersupply_frequency, g.active_time_buckets, g.gap_rank
FROM ({GAP_CELLS_SQL}) g
LEFT JOIN (
  SELECT h3_res8, zone_name, borough FROM (
    SELECT *, row_number() OVER (PARTITION BY h3_res8 ORDER BY location_id) AS rn FROM zone_lookup) WHERE rn = 1
) z ON z.h3_res8 = g.h3_cell
"""

REVENUE_LOSS_CELLS_SQL = f"""
WITH n AS (
  SELECT *, CAST(total_demand_trips AS DECIMAL(20,0)) * CAST(unmet_demand_rate AS DECIMAL(12,6)) AS du
  FROM ({GAP_CELLS_NAMED_SQL})
), l AS (
  SELECT * EXCLUDE (du, undersupply_frequency, active_time_buckets),
         CASE WHEN zone_status = 'UNDERSUPPLIED' THEN round(du * 18.50, 2) ELSE 0 END AS loss,
         CAST(CASE WHEN zone_status = 'UNDERSUPPLIED' THEN round(du, 0) ELSE 0 END AS BIGINT) AS estimated_unmet_trips
  FROM n
)
SELECT * EXCLUDE (loss, estimated_unmet_trips), CAST(loss AS DOUBLE) AS estimated_revenue_loss_usd, estimated_unmet_trips,
       CAST(sum(loss) OVER () AS DOUBLE) AS total_revenue_loss_usd
FROM l
"""

TOP_PICKUP_CELLS_SQL = f"""
SELECT h3_pickup_res8 AS h3_cell, count(*) AS pickups FROM ({ENRICHED_TRIPS_SQL})
GROUP BY 1 ORDER BY pickups DESC, h3_cell LIMIT 10
"""

TRIPS_BY_WEEKDAY_SQL = f"SELECT day_of_week, count(*) AS trips FROM ({ENRICHED_TRIPS_SQL}) GROUP BY 1 ORDER BY 1"

TRIPS_BY_HOUR_SQL = f"SELECT hour_of_day, count(*) AS trips FROM ({ENRICHED_TRIPS_SQL}) GROUP BY 1 ORDER BY 1"

UNMAPPED_ZONE_REPORT_SQL = f"""
SELECT 'pickup' AS trip_end, PULocationID AS location_id, count(*) AS trips FROM ({CLEAN_TRIPS_SQL}) c
WHERE PULocationID NOT IN (SELECT location_id FROM zone_lookup) GROUP BY 2
UNION ALL
SELECT 'dropoff', DOLocationID, count(*) FROM ({CLEAN_TRIPS_SQL}) c
WHERE DOLocationID NOT IN (SELECT location_id FROM zone_lookup) GROUP BY 2
"""

LOOKUP_CARDINALITY_SQL = """
SELECT count(*) AS lookup_rows, count(DISTINCT location_id) AS distinct_location_ids, count(DISTINCT h3_res8) AS distinct_cells,
       (SELECT count(*) FROM (SELECT h3_res8 FROM zone_lookup WHERE h3_res8 IS NOT NULL GROUP BY 1 HAVING count(DISTINCT location_id) >= 2)) AS shared_cells
FROM zone_lookup
"""

LATE_ARRIVAL_MATRIX_SQL = f"""
SELECT year, month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       count(*) AS trips,
       CASE WHEN year(tpep_pickup_datetime) IS NULL THEN 'unknown'
            WHEN year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) = year * 12 + month THEN 'on_time'
            WHEN year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) < year * 12 + month THEN 'late'
            ELSE 'future' END AS status
FROM ({NORMALIZED_TRIPS_SQL}) GROUP BY ALL
"""


STAGED_TRIPS_SQL = f"""
SELECT h3_pickup_res8, h3_dropoff_res8, day_of_week, hour_of_day, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       trip_distance, fare_amount, tip_amount, total_amount, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
FROM ({ENRICHED_TRIPS_SQL})
"""

DUPLICATE_TRIP_REPORT_SQL = f"""
SELECT *, count(*) AS copies FROM ({NORMALIZED_TRIPS_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

LANDED_FILE_AUDIT_SQL = """
SELECT path, modification_time, length, 'trip_file_too_small' AS issue FROM landed_files
WHERE path LIKE '%.parquet' AND contains(path, '/yellow_trips/') AND length < 10000000
UNION ALL
SELECT path, modification_time, length, 'zone_file_too_small' FROM landed_files
WHERE path LIKE '%.geojson' AND length < 500000
UNION ALL
SELECT path, modification_time, length, 'zone_file_not_feature_collection' FROM landed_files
WHERE path LIKE '%.geojson' AND position('FeatureCollection' IN decode(head[1:200], 'replace')) = 0
"""

STATUS_BREAKDOWN_SQL = f"""
WITH r AS ({REVENUE_LOSS_CELLS_SQL}), s(zone_status, status_label, o) AS (
  VALUES ('UNDERSUPPLIED', 'Undersupplied', 1), ('BALANCED', 'Balanced', 2), ('OVERSUPPLIED', 'Oversupplied', 3))
SELECT s.zone_status, s.status_label, count(r.h3_cell) AS cell_count,
       CASE WHEN (SELECT count(*) FROM r) > 0 THEN 100.0 * count(r.h3_cell) / (SELECT count(*) FROM r) END AS pct
FROM s LEFT JOIN r ON r.zone_status = s.zone_status GROUP BY s.zone_status, s.status_label, s.o ORDER BY s.o
"""

GAP_KPIS_SQL = f"""
WITH r AS ({REVENUE_LOSS_CELLS_SQL}),
w AS (SELECT * FROM r WHERE zone_status = 'UNDERSUPPLIED' ORDER BY estimated_revenue_loss_usd DESC, h3_cell LIMIT 1),
t AS (SELECT coalesce(sum(CAST(estimated_revenue_loss_usd AS DECIMAL(38,2))) FILTER (WHERE zone_status = 'UNDERSUPPLIED'), 0) AS total,
             count(*) AS n, count(*) FILTER (WHERE zone_status = 'UNDERSUPPLIED') AS u, count(*) FILTER (WHERE zone_status = 'OVERSUPPLIED') AS o FROM r)
SELECT CAST(total AS DOUBLE) AS total_loss_usd, n AS cells_analyzed, u AS undersupplied_cells, o AS oversupplied_cells,
       CASE WHEN n > 0 THEN 100.0 * u / n END AS undersupplied_pct, CASE WHEN n > 0 THEN 100.0 * o / n END AS oversupplied_pct,
       (SELECT zone_name FROM w) AS worst_zone_name, (SELECT estimated_revenue_loss_usd FROM w) AS worst_loss_usd,
       CASE WHEN total <> 0 THEN 100.0 * (SELECT estimated_revenue_loss_usd FROM w) / CAST(total AS DOUBLE) END AS worst_loss_share_pct,
       (SELECT unmet_demand_rate FROM w) AS worst_unmet_rate
FROM t
"""

LOSS_BY_BOROUGH_SQL = f"""
WITH b AS (
  SELECT borough, CAST(sum(CAST(estimated_revenue_loss_usd AS DECIMAL(38,2))) AS DOUBLE) AS loss_usd
  FROM ({REVENUE_LOSS_CELLS_SQL}) WHERE zone_status = 'UNDERSUPPLIED' AND borough IS NOT NULL GROUP BY borough)
SELECT borough, loss_usd, CASE WHEN max(loss_usd) OVER () <> 0 THEN 100.0 * loss_usd / max(loss_usd) OVER () END AS pct_of_max,
       CASE WHEN loss_usd > 10000000 THEN 'high' WHEN loss_usd > 1000000 THEN 'medium' ELSE 'low' END AS tier
FROM b ORDER BY loss_usd DESC, borough
"""

BOROUGH_GAP_SUMMARY_SQL = f"""
WITH b AS (
  SELECT borough, count(*) AS cells, CAST(sum(total_demand_trips) AS BIGINT) AS d, CAST(sum(total_supply_trips) AS BIGINT) AS s,
         count(*) FILTER (WHERE zone_status = 'UNDERSUPPLIED') AS undersupplied_cells,
         CAST(sum(CAST(estimated_revenue_loss_usd AS DECIMAL(38,2))) AS DOUBLE) AS revenue_loss_usd
  FROM ({REVENUE_LOSS_CELLS_SQL}) GROUP BY borough)
SELECT borough, cells, d AS total_demand_trips, s AS total_supply_trips,
       ((2 * CAST(s AS HUGEINT) * 10000 + d) // (2 * d)) / 10000.0 AS supply_demand_ratio,
       CASE WHEN s >= d THEN 0.0 ELSE ((2 * CAST(d - s AS HUGEINT) * 10000 + d) // (2 * d)) / 10000.0 END AS unmet_demand_rate,
       undersupplied_cells, revenue_loss_usd
FROM b
"""

LOSS_INTENSITY_SQL = f"""
WITH u AS (SELECT h3_cell, zone_name, borough, estimated_revenue_loss_usd FROM ({REVENUE_LOSS_CELLS_SQL}) WHERE zone_status = 'UNDERSUPPLIED')
SELECT *, CASE WHEN max(estimated_revenue_loss_usd) OVER () > 0 THEN estimated_revenue_loss_usd / max(estimated_revenue_loss_usd) OVER () ELSE 0 END AS intensity,
       CASE WHEN max(estimated_revenue_loss_usd) OVER () > 0 THEN estimated_revenue_loss_usd / max(estimated_revenue_loss_usd) OVER () ELSE 0 END * 4500 AS elevation
FROM u
"""

DISTINCT_BOROUGHS_SQL = f"SELECT DISTINCT borough FROM ({REVENUE_LOSS_CELLS_SQL}) WHERE borough IS NOT NULL ORDER BY borough"

UNMAPPED_TRIP_PAIRS_SQL = f"""
SELECT PULocationID AS pu_location_id, DOLocationID AS do_location_id, count(*) AS trips FROM ({CLEAN_TRIPS_SQL}) c
WHERE PULocationID NOT IN (SELECT location_id FROM zone_lookup) OR DOLocationID NOT IN (SELECT location_id FROM zone_lookup)
GROUP BY 1, 2 ORDER BY trips DESC, pu_location_id, do_location_id LIMIT 10
"""

MONTHLY_CELL_GAP_SQL = f"""
WITH e AS ({ENRICHED_TRIPS_SQL}),
ev AS (
  SELECT h3_pickup_res8 AS h3_cell, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, 1 AS d, 0 AS s FROM e
  UNION ALL
  SELECT h3_dropoff_res8, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE), 0, 1 FROM e
), t AS (SELECT h3_cell, pickup_month, CAST(sum(d) AS BIGINT) AS d, CAST(sum(s) AS BIGINT) AS s FROM ev GROUP BY ALL)
SELECT h3_cell, pickup_month, d AS demand_trips, s AS supply_trips,
       CASE WHEN d > 0 THEN ((2 * CAST(s AS HUGEINT) * 10000 + d) // (2 * d)) / 10000.0 END AS supply_demand_ratio,
       CASE WHEN d > 0 THEN CASE WHEN s >= d THEN 0.0 ELSE ((2 * CAST(d - s AS HUGEINT) * 10000 + d) // (2 * d)) / 10000.0 END END AS unmet_demand_rate
FROM t
"""

# The weekly profile without its mean and median ratios (those are checked exactly in the tests).
TEMPORAL_PATTERN_COUNTS_SQL = f"""
WITH g AS (SELECT * FROM ({BUCKET_GAP_SQL}) WHERE demand_trips > 0),
t AS (
  SELECT day_of_week, hour_of_day, CAST(sum(demand_trips) AS BIGINT) AS total_demand_trips, CAST(sum(supply_trips) AS BIGINT) AS total_supply_trips,
         count(*) FILTER (WHERE supply_trips < demand_trips) AS undersupplied_cell_count, count(DISTINCT h3_cell) AS active_cell_count
  FROM g GROUP BY ALL)
SELECT day_of_week, hour_of_day, total_demand_trips, total_supply_trips,
       undersupplied_cell_count, active_cell_count,
       ((2 * CAST(undersupplied_cell_count AS HUGEINT) * 10000 + active_cell_count) // (2 * active_cell_count)) / 10000.0 AS undersupply_cell_rate
FROM t
"""

PARENT_CELL_ROLLUP_SQL = f"""
WITH g AS (
  SELECT *, lower(hex((CAST('0x' || h3_cell AS UBIGINT) & ~(CAST(15 AS UBIGINT) << 52)) | (CAST(7 AS UBIGINT) << 52) | CAST(16777215 AS UBIGINT))) AS parent_cell
  FROM ({BUCKET_GAP_SQL})),
t AS (SELECT parent_cell, count(DISTINCT h3_cell) AS child_cells, CAST(sum(demand_trips) AS BIGINT) AS d, CAST(sum(supply_trips) AS BIGINT) AS s FROM g GROUP BY 1)
SELECT parent_cell, child_cells, d AS total_demand_trips, s AS total_supply_trips,
       CASE WHEN d > 0 THEN ((2 * CAST(s AS HUGEINT) * 10000 + d) // (2 * d)) / 10000.0 END AS supply_demand_ratio,
       CASE WHEN d > 0 THEN CASE WHEN s >= d THEN 0.0 ELSE ((2 * CAST(d - s AS HUGEINT) * 10000 + d) // (2 * d)) / 10000.0 END END AS unmet_demand_rate
FROM t
"""

# Columns of the normalised trips, in order (the 19 trip columns, then year and month).
_NORMALIZED_COLUMNS = [c for c, _ in TRIP_COLUMNS] + [c for c, _ in LANDING_PARTITION]

TRIP_NULL_PROFILE_SQL = f"WITH n AS ({NORMALIZED_TRIPS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS total_rows FROM n"
    for c in _NORMALIZED_COLUMNS
)
