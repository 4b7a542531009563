SELECT address, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM (SELECT {address:address} AS address FROM source_incidents)
WHERE address IS NOT NULL
GROUP BY address
QUALIFY approx_rows * 200 >= total_rows
