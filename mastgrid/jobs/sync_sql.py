"""Reference SQL for the final state of the synced tables after all batches are merged."""

from mastgrid.sql_terms import (
    CELL_COLS,
    HAS_CELL_KEY,
    LATEST_HISTORY_CTE,
    VALID_UPDATES_CTE,
)

TOWER_SYNC_MERGE = f"""
WITH {VALID_UPDATES_CTE},
    listed AS (
        SELECT * FROM towers WHERE {HAS_CELL_KEY}
        QUALIFY row_number() OVER (
            PARTITION BY {CELL_COLS} ORDER BY samples DESC, lat DESC, lon DESC, range_m DESC, radio DESC) = 1)
SELECT {CELL_COLS}, radio, lat, lon, range_m, 'kept' AS origin, NULL::BIGINT AS last_update_id
FROM listed ANTI JOIN last_updates USING ({CELL_COLS})
UNION ALL
SELECT {CELL_COLS}, u.radio, u.lat, u.lon, u.range_m, if(listed.mcc IS NULL, 'inserted', 'updated'), update_id
FROM last_updates u LEFT JOIN listed USING ({CELL_COLS}) WHERE op = 'upsert'"""

QUARTERLY_RELEASE_LOAD = f"""
WITH {LATEST_HISTORY_CTE}
SELECT quadkey, quarter_start, row_id, released_at, avg_d_kbps, avg_u_kbps, tests, iso_country FROM standing"""
