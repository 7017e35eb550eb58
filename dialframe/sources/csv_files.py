"""CSV dialect for incoming contact lists and exports, designed for lossless round trips.

Files are UTF-8 with a header, and quotes are escaped by doubling. An empty field is null and ``""`` is an empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_read_options(line_ending: str = "\n") -> dict[str, str]:
    """Return CSV reader options. An explicit line ending stops the parser from normalizing embedded line breaks."""
    # Spark also reads a quoted empty field as null unless nullValue is set to a distinct sentinel.
    return {
        **_DIALECT,
        "multiLine": "true",
        "lineSep": line_ending,
        "nullValue": uuid.uuid4().hex,
    }


def write_csv(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write a DataFrame as CSV files to a new directory."""
    writer = rows.write.options(
        **_DIALECT, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.partitionBy(*partition_by).csv(path)
