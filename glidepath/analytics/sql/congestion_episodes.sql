-- Sessions grouped by the earliest session they can reach through neighbours.
WITH RECURSIVE links AS MATERIALIZED {neighbouring_sessions}, reach AS (
    SELECT own AS member, own.session_start, own.icao24 FROM links
    UNION
    SELECT member, other.session_start, other.icao24
    FROM reach JOIN links ON own.icao24 = reach.icao24 AND own.session_start = reach.session_start
    WHERE other.icao24 IS NOT NULL
), labelled AS (
    SELECT DISTINCT ON (member) * FROM reach ORDER BY session_start, icao24
)
SELECT session_start AS episode_start, icao24 AS first_icao24, max(member.session_end) AS episode_end,
    count(*) AS session_count, count(DISTINCT member.icao24) AS unique_aircraft,
    sum(member.duration_minutes)::BIGINT AS total_hold_minutes
FROM labelled
GROUP BY session_start, icao24
