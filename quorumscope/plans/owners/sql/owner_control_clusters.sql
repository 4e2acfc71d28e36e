WITH RECURSIVE links AS (
    SELECT DISTINCT owner_id AS a, unnest(list_append(control_ids, worker_id)) AS b
    FROM providers
    WHERE owner_id IS NOT NULL
),
edges AS (
    SELECT a, b FROM links WHERE b IS NOT NULL UNION SELECT b, a FROM links WHERE b IS NOT NULL
),
owners AS (SELECT DISTINCT owner_id FROM providers WHERE owner_id IS NOT NULL),
reached (owner_id, account) AS (
    SELECT owner_id, owner_id FROM owners
    UNION
    SELECT owner_id, b FROM reached JOIN edges ON a = account
)
SELECT owner_id, min(account) AS cluster_id, count(*) AS cluster_owners
FROM reached
WHERE account IN (SELECT owner_id FROM owners)
GROUP BY owner_id
