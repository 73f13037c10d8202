WITH RECURSIVE listed AS (SELECT DISTINCT feed, plate, number FROM ${parts/listings}),
stock AS (SELECT * FROM listed WHERE number <> '' QUALIFY count(*) OVER (PARTITION BY plate) <= 4),
links AS (SELECT DISTINCT a.feed, b.feed AS other FROM stock a JOIN stock b USING (plate)),
reachable(feed, other) AS (
    SELECT DISTINCT feed, feed FROM listed
    UNION
    SELECT reachable.feed, links.other FROM reachable JOIN links ON links.feed = reachable.other
)
SELECT feed, min(other) AS group_feed, count(*) AS group_size FROM reachable GROUP BY feed
