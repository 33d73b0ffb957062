-- The URLs with at least a thousandth of all attempts.
SELECT url, count(DISTINCT rid) AS attempts
FROM request_log
GROUP BY url
QUALIFY attempts * 1000 >= sum(attempts) OVER ()
