-- Every queued request that matches a rule, with the rule of lowest priority number.
SELECT rid, gid, priority, rule_name, status_code,
    coalesce(octet_length(response_body), 0) AS body_length
FROM queued_requests AS request
JOIN intercept_rules AS rule
    ON coalesce(rule.method, '') IN ('', request.method)
    AND regexp_matches(url, url_regex) <> negate
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY priority) = 1
