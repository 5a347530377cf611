"""Reference SQL for a harvest's fetched lines, pending requests and upserted cells."""

from mastgrid.plans.harvest_sql import BOXES
from mastgrid.sql_terms import (
    CELL_COLS,
    NUMBER_PATTERN,
    split_csv_fields,
    has_valid_position,
)

_SUCCESSFUL_RESPONSES = r"""
    answers AS MATERIALIZED (
        SELECT * FROM area_responses WHERE http_status = 200 AND attempt BETWEEN 1 AND 3
        QUALIFY row_number() OVER (PARTITION BY area_id, bbox, kind, page_offset ORDER BY attempt, response_id) = 1),
    page_lines AS (
        SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS csv_line
        FROM (SELECT * EXCLUDE (body),
                     [line FOR line IN regexp_split_to_array(body, '\r\n|\r|\n') IF regexp_matches(line, '\S')][2:]
                         AS lines
              FROM answers WHERE kind = 'page'))"""

_REQUIRED_PAGES = rf"""{BOXES}, {_SUCCESSFUL_RESPONSES},
    needed_pages AS (
        SELECT area_id, bbox, unnest(range(0, TRY_CAST(regexp_extract(
            (CASE WHEN json_valid(body) THEN body END) ->> 'count', '^\d+$') AS INT), 50))::INT AS page_offset
        FROM boxes JOIN answers USING (area_id, bbox) WHERE kind = 'count' AND page_offset IS NULL)"""

AREA_HARVEST = f"""
WITH {_REQUIRED_PAGES}
SELECT area_id, bbox, page_offset, line_no, csv_line FROM needed_pages NATURAL JOIN page_lines"""

AREA_HARVEST_RESUME = f"""
WITH {_REQUIRED_PAGES},
    open_requests AS (
        SELECT area_id, bbox, 'page' AS kind, page_offset FROM needed_pages
        UNION SELECT area_id, bbox, 'count', NULL FROM boxes
        EXCEPT SELECT area_id, bbox, kind, page_offset FROM answers)
SELECT r.*, if(count(attempt) > 0, 'failed', 'unasked') AS state, count(DISTINCT attempt)::INT AS attempts,
       first(http_status ORDER BY attempt DESC, response_id DESC) AS last_status
FROM open_requests r LEFT JOIN area_responses l
  ON l.area_id = r.area_id AND l.bbox = r.bbox AND l.kind = r.kind AND l.page_offset IS NOT DISTINCT FROM r.page_offset
GROUP BY ALL"""

HARVEST_CLEAN_LOAD = rf"""
WITH {_SUCCESSFUL_RESPONSES},
    typed AS (
        SELECT requested_at, response_id, line_no, TRY_CAST(f[1] AS DOUBLE) AS lat, TRY_CAST(f[2] AS DOUBLE) AS lon,
               TRY_CAST(f[3] AS INT) AS mcc, TRY_CAST(f[4] AS INT) AS mnc, TRY_CAST(f[5] AS INT) AS lac,
               TRY_CAST(f[6] AS BIGINT) AS cellid, nullif(f[11], '') AS radio
        FROM (SELECT *, {split_csv_fields("csv_line")} AS f FROM page_lines)
        WHERE len(f) = 17
          AND regexp_full_match(array_to_string(f[:6], ';'), '{NUMBER_PATTERN};{NUMBER_PATTERN};(\d{{1,9}};){{3}}\d{{1,18}}'))
SELECT {CELL_COLS}, lat, lon, radio, count(*) OVER (PARTITION BY {CELL_COLS}) AS listings,
       coalesce(outcome, 'inserted') AS outcome
FROM typed LEFT JOIN (SELECT DISTINCT {CELL_COLS}, 'updated' AS outcome FROM towers) USING ({CELL_COLS})
WHERE {has_valid_position()}
QUALIFY row_number() OVER (PARTITION BY {CELL_COLS} ORDER BY requested_at DESC, response_id DESC, line_no DESC) = 1"""
