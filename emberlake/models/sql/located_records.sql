SELECT * FROM {located:source_incidents}
