-- Dense cells of holding reports, each with the zone of all cells it can reach.
WITH RECURSIVE dense AS (
    SELECT floor(latitude * 64)::BIGINT AS y, floor(longitude * 64)::BIGINT AS x, count(*) AS reports
    FROM {holding_candidates}
    WHERE is_holding_candidate
    GROUP BY y, x
    QUALIFY reports >= 3 AND reports * 1000 >= sum(count(*)) OVER ()
), reach AS (
    SELECT y AS cell_y, x AS cell_x, reports AS observation_count, y, x, reports FROM dense
    UNION
    SELECT cell_y, cell_x, observation_count, dense.*
    FROM reach JOIN dense ON abs(dense.y - reach.y) <= 1 AND abs(dense.x - reach.x) <= 1
)
SELECT cell_y, cell_x, observation_count, min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x,
    count(*) AS zone_cells, sum(reports)::BIGINT AS zone_observations
FROM reach
GROUP BY cell_y, cell_x, observation_count
