"""Read and write source tables as CSV with a header row and day-month-year dates."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from windsift.functions.times import DAY_MONTH_YEAR
from windsift.sources.schemas import SCHEMAS, conform_to_schema

# Quoting follows RFC 4180. Null is an empty field, and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": DAY_MONTH_YEAR,
    "timestampNTZFormat": f"{DAY_MONTH_YEAR} HH:mm:ss[.SSSSSS]",
}


@dataclass(frozen=True)
class TextSource:
    """A directory with one `<table>.csv` file or subdirectory per table.

    Quoted fields may contain line breaks, so files are not splittable. Extracts are therefore written as
    multiple files of at most `rows_per_file` rows. Set `line_end` to read extracts produced by other tools.
    """

    folder: str
    line_end: str = "\n"
    rows_per_file: int = 2_000_000

    def write(self, df: DataFrame, table: str) -> None:
        """Write a new extract of `table`."""
        if self.line_end != "\n":
            raise ValueError(
                "Writing any line end but a line feed would also change line breaks inside fields"
            )
        writer = conform_to_schema(df, table).write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=self.rows_per_file
        )
        writer.csv(f"{self.folder}/{table}.csv", lineSep=self.line_end)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        # Spark parses an unquoted empty field as `nullValue`, then converts any field equal to `nullValue` to null.
        # A sentinel that never occurs in the data prevents quoted empty strings from becoming null too.
        reader = spark.read.schema(SCHEMAS[table]).options(
            **_CSV_OPTIONS, nullValue=uuid4().hex
        )
        return reader.csv(
            f"{self.folder}/{table}.csv",
            lineSep=self.line_end,
            multiLine=True,
            charToEscapeQuoteEscaping='"',
            enforceSchema=False,
            mode="FAILFAST",
        )
