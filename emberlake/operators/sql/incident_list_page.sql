SELECT row_number() OVER (ORDER BY incident_date NULLS LAST, id NULLS LAST, alarm_dttm NULLS LAST, address NULLS LAST) - 1
         AS row_position,
       incident_date, id, alarm_dttm, address
FROM source_incidents
QUALIFY row_position BETWEEN 500 AND 50499
