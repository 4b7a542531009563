SELECT 'prior' AS pull_name, {flat} FROM prior_incidents
UNION ALL
SELECT 'source', {flat} FROM source_incidents
