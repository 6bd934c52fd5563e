SELECT name, hours * 3600000::BIGINT AS span_ms
FROM (VALUES ('1h', 1), ('24h', 24), ('3d', 72), ('7d', 168), ('30d', 720)) AS windows(name, hours)
