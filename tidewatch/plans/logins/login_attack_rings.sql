-- Passes the smallest known address on from neighbor to neighbor until none improves.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT ip, user_id FROM ${valid_logins} WHERE event_type = 'fail' AND ip <> '' GROUP BY ALL HAVING count(*) >= 2
), ties AS (
    SELECT ip, min(ip) OVER (PARTITION BY user_id) AS other FROM links
), neighbors AS MATERIALIZED (
    SELECT ip, other FROM ties UNION SELECT other, ip FROM ties
), rings (ip, ring_ip) USING KEY (ip) AS (
    SELECT DISTINCT ip, ip FROM links
    UNION ALL
    SELECT other, min(news.ring_ip)
    FROM rings AS news JOIN neighbors USING (ip) JOIN recurring.rings AS known ON known.ip = other
    WHERE news.ring_ip < known.ring_ip
    GROUP BY other
), sizes AS (
    SELECT ring_ip, count(DISTINCT ip) AS ring_ips, count(DISTINCT user_id) AS ring_users
    FROM rings JOIN links USING (ip)
    GROUP BY ring_ip
)
SELECT ip, ring_ip, ring_ips, ring_users
FROM rings JOIN sizes USING (ring_ip)
WHERE ring_ips >= 2
