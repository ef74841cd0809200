"""Write results as human-readable text tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_WIDTH = 16


def overwrite_text_table(df: DataFrame, folder: str, decimals: int) -> None:
    """Write an aligned Markdown table, sorted by the first column, as text files in `folder`."""
    widths = {name: max(len(name), _MIN_WIDTH) for name in df.columns}
    header_lines = [
        _format_row([F.lit(name.rjust(width)) for name, width in widths.items()]),
        _format_row([F.lit(":".rjust(width, "-")) for width in widths.values()]),
    ]

    def format_cell(name: str, data_type: str) -> Column:
        text = (
            F.format_number(name, decimals)
            if data_type == "double"
            else F.col(name).cast("string")
        )
        return F.format_string(f"%{widths[name]}s", F.coalesce(text, F.lit("-")))

    header_df = df.sparkSession.range(1).select(
        F.posexplode(F.array(*header_lines)).alias("part", "line")
    )
    body_df = df.select(
        F.lit(len(header_lines)).alias("part"),
        _format_row(
            [format_cell(name, data_type) for name, data_type in df.dtypes]
        ).alias("line"),
        F.col(df.columns[0]).alias("key"),
    )
    lines_df = (
        header_df.unionByName(body_df, allowMissingColumns=True)
        .orderBy("part", "key")
        .select("line")
    )
    lines_df.write.mode("overwrite").text(folder)


def _format_row(cells: list[Column]) -> Column:
    return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
