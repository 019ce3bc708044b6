-- Non-identity rates of each market's latest snapshot, ordered by pair.
WITH latest AS (
    SELECT realm, league, max(snapshot_ts) AS snapshot_ts
    FROM rate_snapshots
    GROUP BY realm, league
)
SELECT DISTINCT r.realm, r.league, r.src, r.dst, r.rate, r.quote_count
FROM rate_snapshots r
JOIN latest l ON r.realm = l.realm AND r.league = l.league AND r.snapshot_ts = l.snapshot_ts
WHERE r.src <> r.dst
ORDER BY r.realm, r.league, r.src, r.dst
