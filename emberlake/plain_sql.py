"""DuckDB reference SQL that defines the expected result of each query.

Each package keeps these statements in its ``sql`` folder, named after its queries. They favour readability
over speed and share no logic with the Spark code, which the tests compare against them. A placeholder such as
``{day:incident_date}`` expands to the ``day`` snippet below, with ``incident_date`` substituted for ``@``.
"""

import re
from importlib.resources import files

from emberlake.schema import INTEGER_FIELDS, MEASURE_FIELDS, TEXT_FIELDS

_DAY_TEMPLATE = r"""CASE WHEN regexp_matches(@, '^\d{4}-\d\d-\d\d') AND @ >= '0001'
                THEN try_strptime(left(@, 10), '%Y-%m-%d')::DATE END"""
_INT_TEMPLATE = r"""CASE WHEN regexp_full_match(@, '\s*[+-]?(\d+|\d*\.\d*)\s*')
                THEN try_cast(regexp_extract(@, '-') || '0' || regexp_extract(@, '^\s*[+-]?(\d*)', 1) AS INT) END"""
_FINITE_DOUBLE = (
    "CASE WHEN isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END"
)
_KEY_COLUMNS = (
    "id, incident_number, neighborhood_district, battalion, point.type AS point_type"
)
_RECORD_TEXT = "concat_ws('|', {}) AS record_text".format(
    ", ".join(f"coalesce({name}::VARCHAR, '~')" for name in TEXT_FIELDS)
)
_COORDINATES = "{} AS longitude, {} AS latitude".format(
    *(_FINITE_DOUBLE.replace("@", f"point.coordinates[{i}]") for i in (1, 2))
)

SNIPPETS = {
    "day": _DAY_TEMPLATE,
    "int": _INT_TEMPLATE,
    "time": r"""CASE WHEN regexp_matches(@, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND @ >= '0001'
                     THEN try_strptime(left(@, 19), '%Y-%m-%dT%H:%M:%S') END""",
    "code": "nullif(nullif(split_part(trim(@, ' '), ' ', 1), ''), '-')",
    "address": """nullif(translate(regexp_replace(trim(@, ' '), ' +', ' ', 'g'),
                                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')""",
    "start": "date_trunc('@', incident_day)::DATE",
    "text_fields": ", ".join(TEXT_FIELDS),
    "text_names": str(list(TEXT_FIELDS)),
    "integer_fields": ", ".join(INTEGER_FIELDS),
    "integer_names": str(list(INTEGER_FIELDS)),
    "measures": "count(*) AS n_rows, count(DISTINCT incident_number) AS n_incidents, "
    + ", ".join(f"sum({name})::BIGINT AS {name}" for name in MEASURE_FIELDS),
    "flat": f"{_KEY_COLUMNS}, point.coordinates[1] AS longitude, point.coordinates[2] AS latitude, {_RECORD_TEXT}",
    "flat_numeric": f"{_KEY_COLUMNS}, {_COORDINATES}, {_RECORD_TEXT}",
    "integers": ", ".join(
        f"{_INT_TEMPLATE.replace('@', name)} AS {name}" for name in INTEGER_FIELDS
    ),
    "typed": """(SELECT * REPLACE ({integers}, nullif(neighborhood_district, '') AS neighborhood_district,
                                   nullif(battalion, '') AS battalion),
                        {day:incident_date} AS incident_day
                 FROM @)""",
    "located": f"""(SELECT *, {_COORDINATES} FROM {{typed:@}}
                    WHERE len(point.coordinates) = 2 AND abs(longitude) <= 180 AND abs(latitude) <= 90
                      AND (longitude <> 0 OR latitude <> 0))""",
    "record": ", ".join(
        f"json_extract_string(@, '{name}') AS {name}" for name in TEXT_FIELDS
    )
    + """, CASE WHEN json_type(@, '$.point') = 'OBJECT' THEN struct_pack(
             type := json_extract_string(@, '$.point.type'),
             coordinates := json_extract_string(@, '$.point.coordinates[*]')) END AS point""",
    "json": "CASE WHEN json_valid(@) THEN @ END",
    "readable_lines": """(SELECT *, {record:object}
                          FROM (SELECT *, {json:payload} AS object FROM landed_records)
                          WHERE json_type(object) = 'OBJECT')""",
    "pages": """(SELECT run_id, page_offset, json_extract(page, '$[*]') AS elements
                 FROM (SELECT *, {json:body} AS page FROM feed_pages)
                 WHERE http_status = 200 AND json_type(page) = 'ARRAY'
                 QUALIFY response_id = max(response_id) OVER (PARTITION BY run_id, page_offset))""",
    "page_records": """(SELECT run_id, page_offset, element_index, {record:element}
                        FROM (SELECT run_id, page_offset, unnest(elements) AS element,
                                     (generate_subscripts(elements, 1) - 1)::INT AS element_index
                              FROM {pages})
                        WHERE json_type(element) = 'OBJECT')""",
    "newest_snapshot_records": """(SELECT snapshot_day, snapshot_seq, record.*
                                   FROM (FROM @
                                         QUALIFY snapshot_seq = max(snapshot_seq) OVER (PARTITION BY snapshot_day))
                                   WHERE record IS NOT NULL)""",
}


def expand_snippets(statement: str) -> str:
    """Recursively expand the snippet placeholders in a SQL statement."""
    return re.sub(
        r"\{([a-z_]+)(?::([^{}]+))?\}",
        lambda match: expand_snippets(SNIPPETS[match[1]].replace("@", match[2] or "")),
        statement,
    )


def load_query_sql(package: str, query_name: str) -> str:
    """Load the reference SQL for a package's query. It expects views named after the data folder's tables."""
    return expand_snippets(
        files(package).joinpath("sql", f"{query_name}.sql").read_text(encoding="utf-8")
    )
