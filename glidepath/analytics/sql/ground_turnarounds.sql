-- Each landing with the next movement, if that is a take-off within 24 hours.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY movement_at) AS number FROM {runway_movements}
)
SELECT inbound.icao24, inbound.movement_at AS landed_at, inbound.callsign AS inbound_callsign,
    outbound.movement_at AS departed_at, outbound.callsign AS outbound_callsign,
    date_sub('minute', landed_at, departed_at) AS ground_minutes
FROM numbered AS inbound LEFT JOIN numbered AS outbound
    ON outbound.icao24 = inbound.icao24 AND outbound.number = inbound.number + 1
    AND outbound.movement = 'takeoff' AND outbound.movement_at <= inbound.movement_at + INTERVAL 24 HOURS
WHERE inbound.movement = 'landing'
