"""Id lists: UTF-8 text files with one id per line.

The files are often named `.csv`, but a line is never split into fields: commas, tabs,
spaces and a leading U+FEFF all belong to the id as written. A list is named by its
file name without the extension, or by the value of a `list_name=<name>` folder
holding its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmerge.sources.text_lines import read_text_lines


def read_id_lists(spark: SparkSession, path: str, windows_line_ends: bool = False, any_line_end: bool = False) -> DataFrame:
    """`list_name, line_no, line` for every line of every list under `path`.

    A line ends at '\\n'. With `windows_line_ends` a '\\r' before it belongs to its end, not to the
    id; with `any_line_end` a '\\r' ends a line as well, alone or before a '\\n'. Bytes that are not
    UTF-8 become U+FFFD.
    """
    lines = read_text_lines(spark, path, name_column="list_name", stem_names=True, any_line_end=any_line_end)
    line = F.make_valid_utf8("line")
    return lines.withColumn("line", F.regexp_replace(line, r"\r\z", "") if windows_line_ends else line)
