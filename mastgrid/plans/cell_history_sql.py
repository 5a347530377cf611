"""Reference SQL for cell version history and the as-of join of speed tests to cells."""

from mastgrid.sql_terms import (
    CELL_COLS,
    DISTINCT_TESTS_CTE,
    VALID_UPDATES_CTE,
    has_valid_position,
    meters,
    technology,
)

TOWER_VERSION_HISTORY = f"""
WITH {VALID_UPDATES_CTE},
    changes AS (
        SELECT * FROM valid_updates
        QUALIFY op = 'delete' OR (op, radio, lat, lon, range_m) IS DISTINCT FROM
            lag((op, radio, lat, lon, range_m)) OVER (PARTITION BY {CELL_COLS} ORDER BY observed_at, update_id))
SELECT update_id, {CELL_COLS}, radio, lat, lon, range_m, observed_at AS valid_from,
       lead(observed_at) OVER (PARTITION BY {CELL_COLS} ORDER BY observed_at, update_id) AS valid_to
FROM changes QUALIFY op = 'upsert'"""

TESTS_WITH_SERVING_CELL = f"""
WITH {VALID_UPDATES_CTE}, {DISTINCT_TESTS_CTE}
SELECT test_id, update_id,
       CASE op WHEN 'upsert' THEN 'active' WHEN 'delete' THEN 'deleted' ELSE 'unknown' END AS cell_state,
       CASE WHEN op = 'upsert' THEN {technology()} END AS technology,
       CASE WHEN op = 'upsert' AND {has_valid_position("t.")} AND {has_valid_position("u.")} THEN {meters("t.", "u.")} END AS meters,
       d_kbps
FROM distinct_tests t LEFT JOIN valid_updates u
  ON t.mcc = u.mcc AND t.mnc = u.mnc AND t.lac = u.lac AND t.cellid = u.cellid AND observed_at <= tested_at
QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY observed_at DESC, update_id DESC) = 1"""
