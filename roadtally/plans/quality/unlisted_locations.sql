SELECT
    sender.location,
    (
        SELECT CASE WHEN count(*) = 1 THEN min(site.location) END
        FROM sensor_sites AS site
        WHERE lower(nfc_normalize(trim(site.location))) = lower(nfc_normalize(trim(sender.location)))
    ) AS listed_as,
    count(*) AS readings,
    max("timestamp") AS last_seen
FROM archived_traffic AS sender
WHERE sender.location IS NOT NULL AND sender.location NOT IN (SELECT location FROM sensor_sites)
GROUP BY sender.location
