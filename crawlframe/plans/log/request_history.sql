-- Each attempt's predecessor within its fingerprint and within its session.
SELECT rid, row_number() OVER of_key AS attempt_no, lag(status_code) OVER of_key AS prev_status,
    epoch_us(ts) - epoch_us(lag(ts) OVER of_key) AS gap_us,
    if(session_id <> '', row_number() OVER of_session, NULL) AS session_step,
    if(session_id <> '', lag(status_code) OVER of_session, NULL) AS session_prev_status,
    if(session_id <> '', epoch_us(ts) - epoch_us(lag(ts) OVER of_session), NULL) AS session_gap_us
FROM ${attempts}
WINDOW of_key AS (PARTITION BY instance, gid ORDER BY ts, rid),
    of_session AS (PARTITION BY instance, session_id ORDER BY ts, rid)
