-- Per topic partition: rows, distinct offsets, redeliveries, ranges, gaps and late messages.
WITH m AS (
  SELECT topic, "partition", "offset", count(*) AS copies, min("timestamp") AS ts
  FROM topic_messages GROUP BY topic, "partition", "offset"
), flagged AS (
  SELECT *, ts < max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
  FROM m
)
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS "rows", count(*) AS messages,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE late) AS late
FROM flagged
GROUP BY topic, "partition"
