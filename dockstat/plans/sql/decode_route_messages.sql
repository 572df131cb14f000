-- Distinct messages per topic, how many decode to a JSON object, and whether the topic is loaded.
WITH msgs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, value FROM feed_messages
),
d AS (
    SELECT topic, TRY(decode(value)) AS txt FROM msgs
)
SELECT topic, count(*) AS messages,
       count(*) FILTER (WHERE CASE WHEN coalesce(json_valid(txt), FALSE) THEN json_type(txt) = 'OBJECT' ELSE FALSE END) AS decoded,
       count(*) - count(*) FILTER (WHERE CASE WHEN coalesce(json_valid(txt), FALSE) THEN json_type(txt) = 'OBJECT' ELSE FALSE END) AS malformed,
       topic IN ('station_status', 'station_information') AS routed
FROM d GROUP BY topic
