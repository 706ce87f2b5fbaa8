-- Each session as `own` with each `other` that overlaps it within 15 km, or with null if none does.
WITH sessions AS {holding_sessions}
SELECT own, other
FROM sessions AS own LEFT JOIN sessions AS other
    ON own.icao24 <> other.icao24
    AND own.session_start <= other.session_end AND other.session_start <= own.session_end
    AND 2 * 6371.01 * asin(sqrt(sin(radians(own.centre_latitude - other.centre_latitude) / 2) ** 2
        + cos(radians(own.centre_latitude)) * cos(radians(other.centre_latitude))
        * sin(radians(own.centre_longitude - other.centre_longitude) / 2) ** 2)) <= 15
