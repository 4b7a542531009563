"""Export results to files for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType

_OPTIONS = {
    "parquet": {},
    "json": {},
    # Quotes are doubled, as spreadsheets expect. Whitespace is kept: 'Harbor ' and 'Harbor' are distinct districts.
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
FORMATS = tuple(_OPTIONS)


def write_export(df: DataFrame, output_path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to a new directory without partitioning. For CSV, nested columns are serialized as JSON."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    if file_format == "csv":
        nested_columns = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, AtomicType)
        ]
        df = df.withColumns({name: to_json(name) for name in nested_columns})
    df.write.format(file_format).options(**_OPTIONS[file_format]).save(output_path)
