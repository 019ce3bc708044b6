WITH latest AS (
    SELECT realm, league, src, dst, rate
    FROM rate_snapshots
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY realm, league)
), sound AS (
    SELECT * FROM latest WHERE src <> dst AND rate > 0 AND isfinite(rate)
), pairs AS (
    SELECT realm, league, src, dst, rate, 'direct' AS method FROM sound
    UNION ALL
    SELECT realm, league, dst, src, 1 / rate, 'reverse' FROM sound s
    WHERE NOT EXISTS (FROM sound o WHERE o.realm = s.realm AND o.league = s.league AND o.src = s.dst AND o.dst = s.src)
), ways AS (
    SELECT a.realm, a.league, a.src, b.dst, count(*) AS ways, median(a.rate * b.rate) AS cross_rate
    FROM sound a JOIN sound b ON a.realm = b.realm AND a.league = b.league AND a.dst = b.src
    WHERE a.src <> b.dst
    GROUP BY ALL
)
SELECT realm, league, src, dst, rate, method, coalesce(ways, 0) AS ways, cross_rate, rate / cross_rate AS ratio
FROM pairs LEFT JOIN ways USING (realm, league, src, dst)
