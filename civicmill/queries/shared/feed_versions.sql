-- The raw versions, once each, with the time at which they are judged.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at),
       TIMESTAMP '2026-12-01 00:00:00' AS as_of
FROM request_updates
