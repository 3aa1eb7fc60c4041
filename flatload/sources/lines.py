"""Where raw JSON lines come from.

Every job works on a *lines* DataFrame with columns ``folder``, ``file_name``
and ``line`` (the raw text, a trailing CR kept), plus ``arrived_at`` when the
source knows it. Two sources produce it:

* :class:`DeliveryFiles` reads ``<base>/<folder>/<file_name>`` text files,
  split on LF only, exactly as delivered; a large one may be a folder of parts;
* :class:`LineTables` reads line tables that already hold one row per line
  (``<dataset>_lines`` with ``folder, file_name, arrived_at, line``).

Both push the folder and file filters down to the scan, so a load reads only
the files it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flatload.datasets import Dataset
from flatload.functions.records import strip_cr

LINE_COLUMNS = ("folder", "file_name", "line")


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON-lines file, or a folder of its parts, as text: one row per LF-separated line.

    Nothing is parsed, trimmed or filtered; empty and white-space lines are
    kept and one trailing CR per line is removed. The file is split across
    tasks by ``spark.sql.files.maxPartitionBytes`` like any text input.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(strip_cr("value").alias("value"))


def _folder_glob(folders: Iterable[str] | None) -> str:
    if folders is None:
        return "*"
    names = sorted(set(folders))
    for name in names:
        if any(ch in name for ch in "{},/*?[]\\"):
            raise ValueError(f"unsupported folder name: {name!r}")
    return names[0] if len(names) == 1 else "{" + ",".join(names) + "}"


def file_folder(file_name: str) -> Column:
    """The delivery folder of the row being read from ``<folder>/<file_name>``, a file or a folder of parts.

    Spark gives the path as a URI; a plus sign in it is a plus sign.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, rf"([^/]+)/\Q{file_name}\E(/[^/]+)?$", 1)


class DeliveryFiles:
    """Delivery folders under one base URI, each holding one file per dataset."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def lines(self, dataset: Dataset, folders: Iterable[str] | None = None) -> DataFrame:
        """Lines of ``dataset``'s file in the given folders (all when None).

        Only ``<folder>/<file_name>`` is matched, so stray copies such as
        ``review.json.tmp`` are never read. A folder without the file adds
        no rows.
        """
        pattern = f"{self.base}/{_folder_glob(folders)}/{dataset.file_name}"
        try:
            raw = self.spark.read.option("lineSep", "\n").text(pattern)
        except AnalysisException:
            return self.spark.createDataFrame([], "folder string, file_name string, line string")
        return spread(raw.select(
            file_folder(dataset.file_name).alias("folder"),
            F.lit(dataset.file_name).alias("file_name"),
            F.col("value").alias("line"),
        ))


class LineTables:
    """Line tables, one per dataset, holding one row per delivered line."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = dict(tables)

    @classmethod
    def from_folder(cls, spark: SparkSession, tables_dir: str,
                    names: Mapping[str, str] | None = None) -> "LineTables":
        """Open ``<tables_dir>/<dataset>_lines.parquet`` for each dataset."""
        names = names or {"review": "review_lines", "checkin": "checkin_lines",
                          "business": "business_lines"}
        return cls({ds: spark.read.parquet(f"{tables_dir.rstrip('/')}/{t}.parquet")
                    for ds, t in names.items()})

    def all_lines(self, dataset_name: str) -> DataFrame:
        """Every row of a dataset's line table, whatever its file name."""
        return self.tables[dataset_name]

    def lines(self, dataset: Dataset, folders: Iterable[str] | None = None) -> DataFrame:
        """Rows of ``dataset``'s canonical file in the given folders (all when None)."""
        df = self.tables[dataset.name].filter(F.col("file_name") == dataset.file_name)
        if folders is not None:
            df = df.filter(F.col("folder").isin(sorted(set(folders))))
        return spread(df)


# Setting: round-robin the scanned lines over this many partitions before
# parsing. Useful when a small input comes as one large row group and would be
# parsed on a single core; unset, lines are parsed where they are read.
SPREAD_SETTING = "flatload.scan.partitions"


def spread(lines: DataFrame) -> DataFrame:
    """The lines over as many partitions as the setting asks for, if it is set."""
    wanted = lines.sparkSession.conf.get(SPREAD_SETTING, None)
    return lines.repartition(int(wanted)) if wanted else lines
