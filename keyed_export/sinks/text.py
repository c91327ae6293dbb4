"""Writing lines as plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(lines: DataFrame, folder: str, column: str = "line") -> None:
    """Write each row's ``column`` as one raw UTF-8 line under a new ``folder``.

    No header, quoting, escaping or compression; every line ends with a
    newline.  How lines spread over files follows the DataFrame's
    partitions.  The folder must not exist yet.
    """
    lines.select(column).write.option("compression", "none").mode("errorifexists").text(folder)
