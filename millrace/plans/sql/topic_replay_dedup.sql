-- One row per topic, partition and offset.
SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages
