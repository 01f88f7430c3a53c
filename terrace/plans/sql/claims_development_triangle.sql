-- uses: _claims_silver
, changes AS (SELECT DISTINCT * FROM claim_log WHERE claim_no IS NOT NULL),
incidents AS (
    SELECT claim_no, policy_no, date_trunc('quarter', arg_max_null(incident_date, change_seq))::DATE AS q FROM changes GROUP BY 1, 2
),
cells AS (
    SELECT q, unnest(range(date_diff('quarter', q, (SELECT max(ingested_at) FROM claim_changes)) + 1)) AS d
    FROM (SELECT DISTINCT q FROM incidents WHERE q IS NOT NULL)
),
states AS (
    SELECT cells.q, cells.d, arg_max(upper(trim(coalesce(c.change_op, ''))) = 'DELETE', c.change_seq) AS deleted,
           arg_max(coalesce(c.total, 0), c.change_seq) AS total
    FROM cells JOIN incidents i ON i.q = cells.q
    JOIN changes c ON c.claim_no = i.claim_no AND c.policy_no IS NOT DISTINCT FROM i.policy_no
         AND c.ingested_at < cells.q + to_months(3 * (cells.d::INTEGER + 1))
    GROUP BY cells.q, cells.d, i.claim_no, i.policy_no
)
SELECT cells.q AS incident_quarter, cells.d::INTEGER AS development_quarter,
       count(*) FILTER (NOT s.deleted) AS claim_count, coalesce(sum(s.total) FILTER (NOT s.deleted), 0)::BIGINT AS claimed_amount
FROM cells LEFT JOIN states s ON s.q = cells.q AND s.d = cells.d GROUP BY 1, 2
