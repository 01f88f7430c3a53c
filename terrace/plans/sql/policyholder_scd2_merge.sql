-- uses: _claims_silver
, named AS (
    SELECT *, try_strptime(date_of_birth, '%d-%m-%Y')::DATE AS dob, borough || ', ' || zip_code AS addr FROM holder_named
), before_t AS (
    SELECT customer_id, norm_name AS name, dob AS date_of_birth, borough, neighborhood, zip_code, addr AS address, ingested_at AS valid_from
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC, change_seq DESC) AS rn
          FROM named WHERE customer_id IS NOT NULL AND ingested_at < TIMESTAMP '2025-01-01') WHERE rn = 1
), staged AS (
    SELECT customer_id, norm_name AS name, dob AS date_of_birth, borough, neighborhood, zip_code, addr AS address
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC, change_seq DESC) AS rn
          FROM named WHERE customer_id IS NOT NULL AND ingested_at >= TIMESTAMP '2025-01-01') WHERE rn = 1
), changed AS (
    SELECT s.customer_id FROM staged s JOIN before_t d USING (customer_id)
    WHERE s.name IS DISTINCT FROM d.name OR s.date_of_birth IS DISTINCT FROM d.date_of_birth OR s.borough IS DISTINCT FROM d.borough
       OR s.neighborhood IS DISTINCT FROM d.neighborhood OR s.zip_code IS DISTINCT FROM d.zip_code OR s.address IS DISTINCT FROM d.address
), fresh AS (
    SELECT customer_id FROM staged WHERE customer_id NOT IN (SELECT customer_id FROM before_t)
)
SELECT d.customer_id, d.name, d.date_of_birth, d.borough, d.neighborhood, d.zip_code, d.address, d.valid_from,
       CASE WHEN d.customer_id IN (SELECT customer_id FROM changed) THEN TIMESTAMP '2025-01-01' END AS valid_to,
       d.customer_id NOT IN (SELECT customer_id FROM changed) AS is_current
FROM before_t d
UNION ALL
SELECT s.customer_id, s.name, s.date_of_birth, s.borough, s.neighborhood, s.zip_code, s.address, TIMESTAMP '2025-01-01', NULL, true
FROM staged s WHERE s.customer_id IN (SELECT customer_id FROM changed) OR s.customer_id IN (SELECT customer_id FROM fresh)
