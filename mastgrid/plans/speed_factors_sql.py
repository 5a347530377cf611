"""Plain SQL equivalents of the 5G correlation and distance band reports."""

from mastgrid.plans.connectivity_sql import COUNTED_TILES


def _mean_rank(value: str) -> str:
    return f"""rank() OVER (PARTITION BY iso_country ORDER BY {value})
               + (count(*) OVER (PARTITION BY iso_country, {value}) - 1) / 2"""


SPEED_5G_CORRELATION = f"""
WITH {COUNTED_TILES}
SELECT iso_country, count(*) AS tiles, count(*) FILTER (WHERE towers_5g > 0) AS tiles_with_5g,
       avg(avg_d_kbps) FILTER (WHERE towers_5g > 0) AS kbps_with_5g,
       avg(avg_d_kbps) FILTER (WHERE towers_5g = 0) AS kbps_without_5g,
       CASE WHEN count(DISTINCT towers_5g) > 1 AND count(DISTINCT avg_d_kbps) > 1
            THEN corr(tower_rank, speed_rank) END AS correlation
FROM (SELECT *, {_mean_rank("towers_5g")} AS tower_rank, {_mean_rank("avg_d_kbps")} AS speed_rank
      FROM counted_tiles JOIN speed_tiles USING (tile_id) WHERE iso_country IS NOT NULL AND avg_d_kbps IS NOT NULL)
GROUP BY iso_country"""

SPEED_BY_DISTANCE_BAND = f"""
WITH {COUNTED_TILES},
    distances(technology, tile_id, meters) AS (
        SELECT 'LTE', * FROM nearest_lte UNION ALL SELECT '5G', * FROM nearest_5g)
SELECT technology,
       list_max([band FOR band IN [0, 250, 500, 1000, 2000, 5000, 20000] IF band <= meters]) AS band_from_m,
       count(*) AS tiles, avg(avg_d_kbps) AS mean_kbps, median(avg_d_kbps::DOUBLE) AS median_kbps
FROM distances JOIN speed_tiles USING (tile_id) WHERE avg_d_kbps IS NOT NULL GROUP BY ALL"""
