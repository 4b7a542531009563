SELECT run_id, page_offset, element_index, {flat_numeric}
FROM (SELECT * REPLACE ({integers}) FROM {page_records})
