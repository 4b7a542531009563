SELECT battalion, {measures}
FROM {typed:source_incidents}
GROUP BY battalion
